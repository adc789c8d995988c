{{rank_languages}}
