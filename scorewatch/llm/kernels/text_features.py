"""Surface features for text quality classification in any whitespace-delimited language."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np

# Each class yields one feature: the fraction of the text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "markup": b"<>[]{}/\\=_`",
    "separators": b"|",
    "symbols": b"#$%&*+@^~",
}
FEATURES = (
    *BYTE_CLASSES,
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_lines",
    "log_words",
    "log_word_length",
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()]
)


def text_features(text: bytes) -> np.ndarray:
    """Compute ``FEATURES`` over the full text. Ratios are square-rooted to stabilise variance."""
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_repeats = [
        max(word_counts.values(), default=1) - 1,
        len(words) - len(word_counts),
        sum(map(operator.eq, words, words[1:])),
    ]
    ratios = [
        *class_counts / max(len(text), 1),
        *(count / max(len(words), 1) for count in word_repeats),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    log_sizes = [math.log1p(len(words)), math.log1p(len(text) / max(len(words), 1))]
    return np.concatenate([np.sqrt(ratios), log_sizes])
