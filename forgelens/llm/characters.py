"""A lookup table from Unicode code point to character class, for vectorised text processing."""

import sys
import unicodedata
from functools import cache

import numpy as np

# Order matters: letters come first, followed by combining marks.
(
    LOWER,
    UPPER,
    CASELESS,
    MARK,
    DIGIT,
    SPACE,
    STOP,
    PAUSE,
    EXCLAMATION,
    ENCLOSING,
    SYMBOL,
) = range(11)
NUM_CHAR_CLASSES = SYMBOL + 1

# Unicode general categories for each class. Unlisted categories default to SYMBOL.
_CLASS_CATEGORIES = {
    LOWER: "Ll",
    UPPER: "Lu Lt",
    CASELESS: "Lm Lo",
    MARK: "Mn Mc Me",
    DIGIT: "Nd Nl No",
    SPACE: "Zs Zl Zp",
    ENCLOSING: "Pd Ps Pe Pi Pf",
}
# Overrides for characters whose category does not reflect their use in prose.
_CLASS_CHARACTERS = {
    SPACE: "\t\n\v\f\r",
    STOP: ".?¿…。？؟।",
    PAUSE: ",;:、，；：،",
    EXCLAMATION: "!¡！",
    ENCLOSING: "\"'",
}


@cache
def character_kinds() -> np.ndarray:
    """Return the class of each code point. Build this on the driver and pass it to the tasks."""
    class_by_category = {
        name: char_class
        for char_class, names in _CLASS_CATEGORIES.items()
        for name in names.split()
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(
        (class_by_category.get(name, SYMBOL) for name in categories), np.uint8
    )
    for char_class, characters in _CLASS_CHARACTERS.items():
        char_classes[code_points(characters)] = char_class
    return char_classes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
