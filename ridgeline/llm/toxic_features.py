"""Dense toxicity features of texts, measured in Python workers.

This module imports nothing of Spark ML, which would take tens of megabytes in every worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.llm.texts import SLICE_ROWS, plain_words, small, utf8_texts

#: Lengths in bytes of the word beginnings that the lexicon holds.
STEMS = (4, 5, 6, 8)
#: Log odds from which a beginning counts as weakly and as strongly toxic.
WEAK, STRONG = 2.0, 5.0
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer sie ihnen tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".encode().split()
)
FEATURES = (
    "strong_density", "weak_density", "strong_words", "weak_words", "heaviest", "near_second_person", "second_person",
    "capitals", "punctuation", "exclamations", "obfuscated", "words",
)
_SWAPS = bytes.maketrans(b"013457@$", b"oieastas")
_LETTERS = bytes(b for b in range(256) if not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128))
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_PUNCTUATION = bytes(b for b in range(256) if not 33 <= b <= 47 and not 58 <= b <= 64)


def stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in small(batches):
        for text, label in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            (toxic if label else clean).update({w[:n] for w in plain_words(text) for n in STEMS})
    stems = list(toxic | clean)
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.binary()), *(pa.array([c[s] for s in stems], pa.int64()) for c in (toxic, clean))], ["stem", "toxic", "clean"]
    )


def text_features(lexicon: dict[bytes, float]) -> Callable[..., Column]:
    """A column function from texts to their features."""
    roots = {stem[: STEMS[0]] for stem in lexicon}

    def weight(word: bytes) -> float:
        return next((lexicon[word[:n]] for n in reversed(STEMS) if word[:n] in lexicon), 0.0)

    def measure(text: bytes) -> list[float]:
        words = plain_words(text)
        n = len(words)
        if not n:
            return [0.0] * len(FEATURES)
        mixed = [w for w in text.split() if (p := w.strip(b".,;:!?\"'()*#%$&|")) and not p.isalpha() and p[:1].isalpha() and p.isascii()]
        hits = [(i, weight(w)) for i, w in enumerate(words) if w[: STEMS[0]] in roots]
        for word in mixed:
            plain = word.lower().translate(_SWAPS).translate(None, _LETTERS)
            if plain[: STEMS[0]] in roots:
                hits.append((-100, weight(plain)))
        strong = [i for i, x in hits if x >= STRONG]
        weak = sum(WEAK <= x < STRONG for _, x in hits)
        you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
        close = 0
        if strong and you:
            at = np.array(you)
            close = sum(int(np.abs(at - i).min()) <= 5 for i in strong)
        letters, size = len(text.translate(None, _LETTERS)), len(text)
        return [
            len(strong) / n, weak / n, float(len(strong)), float(weak), max((x for _, x in hits), default=0.0),
            close / max(1, len(strong)), len(you) / n, len(text.translate(None, _NOT_CAPITALS)) / max(1, letters),
            len(text.translate(None, _NOT_PUNCTUATION)) / size, text.count(b"!") / n, len(mixed) / n, log(1 + n),
        ]

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(start, SLICE_ROWS) for start in range(0, len(texts), SLICE_ROWS))
        return pa.array([measure(text) for part in parts for text in utf8_texts(part)], pa.list_(pa.float64()))

    return measured
