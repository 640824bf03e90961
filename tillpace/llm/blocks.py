"""Arrow batches of rows with a text column, and words of them as numpy arrays.

Everything works on UTF-8 bytes: the white space that separates words is ASCII, so word
borders in bytes are those in characters, and a character is a byte that does not
continue another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillpace.session import new_work_folder

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n + 1, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


@dataclass
class TextBlock:
    """Some whole texts: their bytes end to end, and where each begins."""

    data: np.ndarray
    offsets: np.ndarray
    _rolling: tuple[np.ndarray, np.ndarray] | None = None

    @staticmethod
    def of(texts: pa.Array) -> "TextBlock":
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        return TextBlock(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "TextBlock":
        """A-Z in lower case, other letters as they are."""
        upper = (self.data >= 65) & (self.data <= 90)
        return TextBlock(self.data + upper.astype(np.uint8) * np.uint8(32), self.offsets)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the number of its text.

        ``between`` marks the bytes that separate words, by default ASCII white space.
        """
        inside = ~between[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        borders = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before[borders] = False
        after[borders - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges have equal hashes anywhere."""
        if self._rolling is None:
            n = len(self.data)
            sums = np.cumsum(_BYTE_CODES[self.data] * _powers(_BASE, n)[:n], dtype=np.uint64)
            self._rolling = np.concatenate([[np.uint64(0)], sums]), _powers(_BASE_INVERSE, n)
        rolling, inverse = self._rolling
        return mix((rolling[ends] - rolling[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of all but its last part and of that part."""
    return mix(left * np.uint64(_BASE) + right)


def pieces(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``block_bytes`` together, one text at least."""
    ends = np.frombuffer(texts.cast(pa.large_binary()).buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + block_bytes, "right")) - 1)
        yield at, to
        at = to


def annotate(
    docs: DataFrame,
    make: Callable[[], Callable[[pa.Array], dict[str, object]]],
    fields: list[StructField],
    keep: list[str] | None = None,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each row as a struct column ``row``, beside the columns computed from its text.

    ``make`` runs once in each task and returns the function from texts to columns. The
    struct holds the columns ``keep`` (default: all), so that no name can clash.
    """
    keep = docs.columns if keep is None else keep
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    packed = docs.select(row) if text in keep else docs.select(row, F.col(text).cast("string").alias("text"))
    inside = text in keep
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field(keep.index(text)) if inside else batch.column(1)
            for at, to in pieces(texts, block_bytes):
                found = compute(texts.slice(at, to - at))
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(at, to - at), *[x if isinstance(x := found[n], pa.Array) else pa.array(x) for n in names]], ["row", *names])

    return packed.mapInArrow(run, StructType([packed.schema["row"], *fields]))


def unpacked(annotated: DataFrame) -> DataFrame:
    """The columns of ``row`` and the computed ones; a computed one replaces its namesake."""
    new = [c for c in annotated.columns if c != "row"]
    taken = {c.lower() for c in new}
    old = [c for c in annotated.schema["row"].dataType.names if c.lower() not in taken]
    return annotated.select(*[F.col(f"row.`{c}`").alias(c) for c in old], *new)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared work folder and read again.

    This cuts the lineage, and a lost executor costs no more than its running tasks.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int):
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
