"""Short codes for vectors: each vector is cut into parts, and each part is replaced by its nearest codebook entry.

All arithmetic is on whole numbers, so that every machine finds the same codes. Distances are taken between
Walsh-Hadamard transforms. The transform keeps squared distances but for a constant factor, and gathers most of a
smooth part's content in its first coefficients, those of the fewest sign changes. Added up in that order, most
entries exceed the best one after a few coefficients and drop out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import ship_package, write_through

SCALE = 1024
_BLOCK_ROWS = 4096  # vectors compared at once: with 256 entries 8 MB
_MOST = 2.0 ** 50  # larger components count as this
_LARGEST = (1 << 63) - 1


def walsh(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, zero-padded to a power of two, in order of sign changes."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    found = np.zeros((len(parts), size), parts.dtype)
    found[:, :parts.shape[1]] = parts
    changes = np.zeros(size, int)
    half = 1
    while half < size:
        pairs = found.reshape(len(parts), size // (2 * half), 2, half)
        found = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(parts), size)
        half *= 2
    for i in range(size):
        signs = [(i & j).bit_count() & 1 for j in range(size)]
        changes[i] = sum(map(int.__ne__, signs, signs[1:]))
    return found[:, np.argsort(changes)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed part the nearest transformed entry, the first of equally near ones, and the scaled distance."""
    size = parts.shape[1]
    start = max(1, size // 4)
    partial = np.zeros((len(parts), len(entries)), parts.dtype)
    for i in range(start):
        partial += (parts[:, i, None] - entries[None, :, i]) ** 2
    # No entry can win once it is farther than one whose whole distance is known.
    limit = ((parts - entries[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= limit[:, None])
    distance = partial[row, entry]
    for i in range(start, size):
        distance = distance + (parts[row, i] - entries[entry, i]) ** 2
        stays = distance <= limit[row]
        row, entry, distance = row[stays], entry[stays], distance[stays]
    order = np.lexsort((entry, distance, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return entry[first], distance[first]


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Components times 1024, rounded down, as (vector, part, position)."""
    values = np.floor(np.clip(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), -_MOST, _MOST) * SCALE)
    # Where squares could leave 64 bits, Python's own numbers take over.
    largest = np.abs(values).max(initial=0)
    whole = values.astype(np.int64) if largest < 1 << 24 else np.array([int(x) for x in values], object)
    return whole.reshape(len(vectors), parts, -1)


def _assign(whole: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every part, as (vector, part), and each vector's squared distance summed over its parts."""
    if codebooks.dtype == object:
        whole = whole.astype(object)
    codes = np.zeros(whole.shape[:2], np.int64)
    errors = np.zeros(len(whole), whole.dtype)
    for part, book in enumerate(codebooks):
        entries = walsh(book)
        for at in range(0, len(whole), _BLOCK_ROWS):
            block = slice(at, at + _BLOCK_ROWS)
            codes[block, part], scaled = nearest_entries(walsh(whole[block, part]), entries)
            errors[block] += scaled // entries.shape[1]
    return codes, errors


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Columns ``vec_id``, ``label`` and ``embedding`` of the rows that can be coded.

    Left out are null vectors, those with null, infinite or not-a-number components, and those whose length is not
    that of the first usable vector (by vec_id), a positive multiple of ``parts``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull()).where(
        (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & finite).select("vec_id", "label", "embedding")
    first = kept.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    return kept.where(F.size("embedding") == (first[0] if first else 0))


def _improved(kept: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the mean, rounded down, of the parts nearest to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), object)
        for batch in batches:
            whole = _whole_numbers(batch.column(0), parts)
            cells = _assign(whole, codebooks)[0] + np.arange(parts) * entries
            counts += np.bincount(cells.ravel(), minlength=len(counts))
            own = np.zeros(totals.shape, whole.dtype)
            np.add.at(own, cells.ravel(), whole.reshape(-1, width))
            totals += own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array([[str(x) for x in row] for row in totals[used]], pa.list_(pa.string()))],
            names=["cell", "count", "totals"])

    # One row per task and entry, and one per entry after the shuffle.
    rows = kept.select("embedding").mapInArrow(sums, "cell long, count long, totals array<string>").groupBy("cell").agg(
        F.sum("count"), F.array(*[F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(width)])).collect()
    better = codebooks.copy()
    for cell, count, totals in rows:
        better[cell // entries, cell % entries] = [int(x) // count for x in totals]
    return better


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as (part, entry, position).

    The table has ``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance
    between the vector and its code in units of 1/1024. Codebooks start as the parts of the ``entries`` smallest
    vec_ids, at most 256, and are improved ``rounds`` times over all vectors. Repeated rows are coded alike; fewer vectors than
    ``entries`` give smaller codebooks, and none an empty table. Components beyond 2^50 count as 2^50, and an
    error beyond 64 bits is given as the largest number of 64 bits. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    ship_package(vectors.sparkSession)
    kept = write_through(usable_vectors(vectors, parts), "vectors")
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").collect()
    start = _whole_numbers(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts) if first else np.zeros((0, parts, 1), np.int64)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        codebooks = _improved(kept, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = _assign(_whole_numbers(batch.column(2), parts), codebooks)
            digits = codes.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()),
                 pa.array([min(int(x), _LARGEST) for x in errors], pa.int64())], names=["vec_id", "label", "code", "error"])

    types = [f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    return kept.mapInArrow(encode, ", ".join([*types, "code string, error long"])), codebooks


def vector_codes(spark, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = write_through(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("group")).agg(F.least(
        F.sum(F.col("error").cast("decimal(38,0)")), F.lit(_LARGEST)).cast("long").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for x in codebooks.ravel()).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["group"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
