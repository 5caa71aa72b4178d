"""Numbers of subword tokens of whole texts, long ones taken piece by piece.

A sentencepiece model merges neighbouring symbols over the whole text, and its time and memory per
character grow with the length. So a long text is encoded in overlapping chunks. Each token is placed
by the bytes it covers, and two chunks are joined where both end a token at the same place and agree on
the token before or after it. Then every pair of neighbours in the joined tokens also stands in the
encoding of one chunk. No merge can cross such a joint, because merges depend only on the symbols beside
them, so the joined tokens are those of the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

SPACE = "▁"  # the mark that sentencepiece puts in place of a space, and before each text


class ChunkedCounter:
    """Counts the tokens that a sentencepiece model gives a text, ``chunk`` characters at a time."""

    def __init__(self, model: bytes, chunk: int = 4096, overlap: int = 32):
        if chunk < 1 or overlap < 1:
            raise ValueError("chunk and overlap must be positive")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.pieces.get_piece_size())
        probe = "\ufb01  x "  # a ligature and spaces, which a model that changes texts would replace
        if self.pieces.decode(self.pieces.encode(probe)) != probe or not any(map(self.pieces.is_byte, ids)):
            raise ValueError("the model must take texts as they are and spell unknown characters in bytes")
        self.widths = np.array([1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).encode()) for i in ids])

    def encode(self, text: str) -> np.ndarray:
        return self.pieces.encode_as_numpy(text, add_bos=False, add_eos=False)

    def count(self, text: str) -> int:
        """Number of tokens of the whole text."""
        done, end = 0, min(self.chunk, len(text))
        tokens = self.encode(text[:end])
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(end - overlap, 0)
                reach = min(end + max(self.chunk, overlap), len(text))
                following = self.encode(text[start:reach])
                if start == 0:  # all that came before is encoded again
                    done, tokens = 0, following
                    break
                joint = self._joint(tokens, following, text[start:end])
                if joint is not None:
                    done, tokens = done + joint[0], following[joint[1]:]
                    break
                overlap *= 2
            end = reach
        return done + len(tokens)

    def _joint(self, tokens: np.ndarray, following: np.ndarray, shared: str) -> tuple[int, int] | None:
        """How many of ``tokens`` and of ``following`` lie before a place where they can be joined.

        ``shared`` is the text at the end of the one and the start of the other.
        """
        size = len(shared.replace(" ", SPACE).encode())
        before = max(len(tokens) - size - 1, 0)  # no token is shorter than a byte
        tokens, following = tokens[before:], following[: size + len(SPACE.encode()) + 1]
        # places are bytes from the start of the shared text; the model put a space mark before it
        ours = size - np.cumsum(self.widths[tokens[::-1]])[::-1]
        theirs = np.cumsum(self.widths[following]) - len(SPACE.encode())
        first = int(np.searchsorted(ours, 0, "right"))
        _, left, right = np.intersect1d(ours[first:], theirs[:-1], assume_unique=True, return_indices=True)
        left += first  # the token that starts there; in the other text, the one that ends there
        same = (tokens[left] == following[right + 1]) | (tokens[left - 1] == following[right]) & (left > 0)
        if not same.any():
            return None
        last = int(np.flatnonzero(same)[-1])
        return before + int(left[last]), int(right[last]) + 1


@lru_cache(maxsize=2)
def _counter(model: bytes, chunk: int, overlap: int) -> ChunkedCounter:
    return ChunkedCounter(model, chunk, overlap)


def default_model() -> str:
    """The model used unless another is given; ``TOKENIZER_DIR`` names its folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, model: str | None = None, text: str = "text", out: str = "n_tokens",
                 chunk: int = 4096, overlap: int = 32) -> DataFrame:
    """Add the number of tokens that a sentencepiece model gives each whole text.

    Nothing is added around a text, and strings that look like special tokens are ordinary text. Where
    two chunks can't be joined, as in a long run of one character, their overlap is doubled, if need be
    back to the start of the text. Null and empty texts have 0 tokens. A column already called
    ``n_tokens`` is replaced; other columns and repeated rows stay as they are.
    """
    with open(model or default_model(), "rb") as file:
        content = file.read()
    kept = [x for x in docs.columns if x != out]

    def run(batches):
        counter = _counter(content, chunk, overlap)
        for batch in batches:
            counts = [counter.count(value.as_py() or "") for value in batch[text]]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(counts, pa.int64())], [*kept, out])

    return docs.mapInArrow(run, StructType([*(docs.schema[x] for x in kept), StructField(out, LongType())]))
