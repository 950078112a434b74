"""Unicode script detection based on code point ranges."""

import unicodedata

import numpy as np

# Unicode blocks of each script, as inclusive (first, last) code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids index this list. Id 0 covers characters that are neither letters nor combining marks.
SCRIPTS = ["None", "Other", *SCRIPT_RANGES]

# Lookup table size. There are no letters at or above code point CODE_POINTS - 1.
CODE_POINTS = 0x32400


def build_script_lookup() -> np.ndarray:
    """Build a lookup table of script ids for the first ``CODE_POINTS`` code points."""
    categories = np.array(
        [unicodedata.category(chr(cp))[0] for cp in range(CODE_POINTS)]
    )
    script_ids = np.where(categories == "L", SCRIPTS.index("Other"), 0).astype(np.uint8)
    is_letter_or_mark = (categories == "L") | (categories == "M")
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            script_ids[first : last + 1] = is_letter_or_mark[
                first : last + 1
            ] * SCRIPTS.index(script)
    return script_ids
