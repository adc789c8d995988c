"""Bot account detection by login."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that identify a lowercased login as a bot account.
BOT_PATTERNS = ("[bot]", "-bot", "_bot", "dependabot", "github-actions", "renovate")


def matching_bot_pattern(
    login: Column | str, patterns: Sequence[str] = BOT_PATTERNS
) -> Column:
    """Return the first pattern that is a literal substring of the lowercased login, or null."""
    lowercase_login = F.lower(login)
    matches = [
        F.when(lowercase_login.contains(pattern), pattern) for pattern in patterns
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def looks_like_bot(
    login: Column | str, patterns: Sequence[str] = BOT_PATTERNS
) -> Column:
    """Check whether the lowercased login contains any of the patterns, using a single regex."""
    return (
        F.lower(login).rlike("|".join(map(re.escape, patterns)))
        if patterns
        else F.lit(False)
    )
