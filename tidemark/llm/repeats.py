"""Removal of long passages that repeat across documents, found by recompression.

Every document is rewritten in rounds. One round names runs of equal symbols, then pairs of neighbours; a name is
a hash of what it replaces, so it is the same in every document without any exchange. Equal passages therefore get
equal symbols in their interior, whatever surrounds them. One Spark shuffle of these few symbols reveals which of
them occur in several documents. Only windows whose whole interior is shared are then compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.llm.storage import join_matching, ship_package, write_through
from tidemark.llm.words import inverse, mix, named_words, powers, split_words

_ROUNDS = 4
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_FAR = 1 << 60
_PRIME = np.uint64(0x9FB21C651E98DF25)
_BASES = np.uint64(0xD1342543DE82EF95), np.uint64(0xAF251AF3B0F025B5)


class Symbols:
    """Symbols of several documents laid end to end.

    ``name`` is what a symbol stands for. ``low`` and ``high`` bound the words that decide that it exists: any
    text that holds these words holds the same symbol at the same place. Symbols that depend on a document's
    beginning or end have bounds that no window reaches.
    """

    def __init__(self, names: np.ndarray, document: np.ndarray):
        at = np.arange(len(names))
        self.name, self.document, self.low, self.high = names, document, at, at + 1

    def _beside(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Low bound of the symbol before ``first`` and high bound of the one after ``last``."""
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(self.name) - 1)
        low = np.where((first > 0) & (self.document[before] == self.document[first]), self.low[before], -_FAR)
        high = np.where((last < len(self.name) - 1) & (self.document[after] == self.document[last]),
                        self.high[after], _FAR)
        return low, high

    def name_runs(self) -> None:
        """Replace each maximal run of one symbol by a symbol for it and its length."""
        same = (self.name[1:] == self.name[:-1]) & (self.document[1:] == self.document[:-1])
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        last = np.concatenate([first[1:], [len(self.name)]]) - 1
        length = (last - first + 1).astype(np.uint64)
        low, high = self._beside(first, last)
        name = np.where(length > 1, mix(self.name[first] + length * _PRIME), self.name[first])
        self.name, self.document, self.low, self.high = name, self.document[first], low, high

    def name_pairs(self, turn: int) -> None:
        """Replace neighbours (left, right) by one symbol; a bit of each symbol's name says which side it takes."""
        left = (self.name >> np.uint64(turn)) & np.uint64(1) == 0
        joined = np.zeros(len(left), bool)
        joined[:-1] = left[:-1] & ~left[1:] & (self.document[1:] == self.document[:-1])
        second = np.concatenate([[False], joined[:-1]])
        at = np.arange(len(left))
        low, high = self._beside(at, at)
        # A joined pair depends on itself. Others depend on the neighbour that they could have joined.
        low, high = np.where(left, self.low, np.minimum(low, self.low)), np.where(left, np.maximum(high, self.high), self.high)
        after = np.minimum(at + 1, len(at) - 1)
        low, high = np.where(joined, np.minimum(self.low, self.low[after]), low), np.where(
            joined, np.maximum(self.high, self.high[after]), high)
        name = np.where(joined, mix(self.name * _PRIME + self.name[after]), self.name)
        stays = ~second
        self.name, self.document, self.low, self.high = name[stays], self.document[stays], low[stays], high[stays]


def interior_symbols(names: np.ndarray, document: np.ndarray, window: int) -> Symbols:
    """Symbols after all rounds that a window of ``window`` words can hold together with all they depend on.

    Half of them, chosen by name, are enough to tell repeated passages from others. Their names also tell all words
    that they depend on: equal windows agree in those too, while common phrases stand in different surroundings.
    """
    symbols = Symbols(names, document)
    if len(names):
        for turn in range(_ROUNDS):
            symbols.name_runs()
            symbols.name_pairs(turn)
        fits = (symbols.high - symbols.low <= window) & (symbols.name >> np.uint64(63) == 0)
        for key in ("name", "document", "low", "high"):
            setattr(symbols, key, getattr(symbols, key)[fits])
        symbols.name = mix(symbols.name * _PRIME + span_names(names, symbols.low, symbols.high - symbols.low, _PRIME))
    return symbols


def span_names(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: np.uint64) -> np.ndarray:
    """64-bit names of the spans of ``lengths`` words at ``starts``: polynomials over their words."""
    sums = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(mix(names ^ base) * powers(base, len(names)), out=sums[1:])
    return mix((sums[starts + lengths] - sums[starts]) * powers(inverse(base), len(names))[starts])


def window_names(names: np.ndarray, starts: np.ndarray, window: int) -> list[np.ndarray]:
    """Two independent 64-bit names of the windows at ``starts``."""
    return [span_names(names, starts, window, base) for base in _BASES]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def _numbers(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).to_numpy(zero_copy_only=False)


def _symbol_rows(window: int):
    """Rows for each interior symbol of a document and, at position -1, for the document as a whole.

    A whole document has two independent names, ``symbol`` and ``second``; other symbols have zero as the latter.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, keys = _numbers(batch, 0), _numbers(batch, 1)
            for begin, names, begins in named_words(batch.column(2)):
                sizes = np.diff(begins)
                document = np.repeat(np.arange(len(sizes)), sizes)
                symbols = interior_symbols(names, document, window)
                before = np.searchsorted(symbols.document, np.arange(len(sizes)))
                position = np.arange(len(symbols.name)) - before[symbols.document]
                place = np.arange(len(names)) - begins[document]
                long = np.flatnonzero(sizes >= window)
                whole = []
                for base in _BASES:
                    sums = np.zeros(len(names) + 1, np.uint64)
                    np.cumsum(mix(names ^ base) * powers(base, len(names))[place], out=sums[1:])
                    whole.append(mix(sums[begins[long + 1]] - sums[begins[long]]))
                at = begin + np.concatenate([symbols.document, long])
                yield _batch(doc_id=doc_ids[at], row_key=keys[at],
                             symbol=np.concatenate([symbols.name, whole[0]]).view(np.int64),
                             second=np.concatenate([np.zeros(len(symbols.name), np.uint64), whole[1]]).view(np.int64),
                             position=np.concatenate([position, np.full(len(long), -1)]).astype(np.int32))
    return rows


def _window_rows(window: int):
    """Rows for each window all of whose interior symbols occur in several documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, keys, shared = _numbers(batch, 0), _numbers(batch, 1), batch.column(3)
            shared_values, shared_ends = shared.values.to_numpy(), shared.offsets.to_numpy()
            for begin, names, begins in named_words(batch.column(2)):
                sizes = np.diff(begins)
                document = np.repeat(np.arange(len(sizes)), sizes)
                symbols = interior_symbols(names, document, window)
                before = np.searchsorted(symbols.document, np.arange(len(sizes)))
                ends = shared_ends[begin:begin + len(sizes) + 1]
                own = np.ones(len(symbols.name), bool)
                own[np.repeat(before, np.diff(ends)) + shared_values[ends[0]:ends[-1]]] = False
                # A window with a symbol that no other document has cannot repeat.
                change = (np.bincount(np.maximum(symbols.high[own] - window, 0), minlength=len(names) + 1)
                          - np.bincount(symbols.low[own] + 1, minlength=len(names) + 1))
                possible = np.cumsum(change)[:len(names)] == 0
                possible &= np.arange(len(names)) + window <= begins[1:][document]
                starts = np.flatnonzero(possible)
                at, (one, two) = document[starts], window_names(names, starts, window)
                yield _batch(doc_id=doc_ids[begin + at], row_key=keys[begin + at], one=one.view(np.int64),
                             two=two.view(np.int64), start=(starts - begins[at]).astype(np.int32))
    return rows


def cut_words(text: str | None, firsts: np.ndarray, lasts: np.ndarray, window: int) -> tuple[int, int, str | None]:
    """Words of ``text``, words in repeated windows, and the text without the latter; the rest stays as it is.

    The windows start at every word from one of ``firsts`` to the one of ``lasts`` at the same place."""
    if not text:
        return 0, 0, text
    if not len(firsts):
        return len(split_words(text)), 0, text
    raw = text.encode("utf-8", "surrogatepass")
    spans = np.array([m.span() for m in _WORD.finditer(raw)]).reshape(-1, 2)
    change = np.zeros(len(spans) + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, np.minimum(lasts.astype(np.int64) + window, len(spans)), -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    kept = b" ".join(raw[spans[a, 0]:spans[b - 1, 1]] for a, b in zip(edges[::2], edges[1::2]))
    return len(spans), int(gone.sum()), kept.decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with its repeated passages cut out of ``text``, plus ``n_words`` and ``n_removed``.

    A window is ``window`` consecutive words of one document. A word goes if it lies in a window whose words also
    stand in a document with a smaller doc_id. All windows are judged on the input. What stays keeps its white
    space; a cut leaves one space. Null texts stay null and have no words. Rows with a null doc_id are neither
    cut nor compared. Rows that share a doc_id never count against each other. Further columns pass through, but
    for earlier ones named like the two new ones, which are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    # The row as one column, so that no name of its own can clash.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text",
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("record"))
    texts = keyed.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "row_key", "text")
    row = ["doc_id", "row_key"]
    symbols = write_through(texts.mapInArrow(
        _symbol_rows(window), "doc_id long, row_key long, symbol long, second long, position int"), "symbols")
    shared = symbols.groupBy("symbol", "second").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("top")).where("low < top")
    found = symbols.join(shared, ["symbol", "second"]).groupBy(*row).agg(
        F.max((F.col("position") < 0) & (F.col("doc_id") > F.col("low"))).alias("copy"),
        F.collect_set(F.when(F.col("position") >= 0, F.col("position"))).alias("shared"))
    found = write_through(found, "shared-symbols")
    # A copy of a whole document needs no closer look: all its words go, and the first copy has the same windows.
    # All others are looked at, since a window in a long run of one word has no interior symbol.
    windows = write_through(join_matching(texts, found, row, "row_key").where("copy IS NULL OR NOT copy").select(
        *row, "text", F.coalesce("shared", F.array().cast("array<int>")).alias("shared")).mapInArrow(
        _window_rows(window), "doc_id long, row_key long, one long, two long, start int"), "windows")
    # Written first, so that the join is free to split a window that very many documents share.
    first = write_through(windows.groupBy("one", "two").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("top")).where("low < top"), "repeated-windows")
    # Only the ends of each run of neighbouring windows are kept: few numbers can be sent to the texts.
    firsts, lasts = (F.sort_array(F.array_except("starts", neighbours)) for neighbours in (
        F.transform("starts", lambda start: start + 1), F.transform("starts", lambda start: start - 1)))
    nowhere = F.array().cast("array<int>")
    cuts = windows.join(first, ["one", "two"]).where("doc_id > low").groupBy(*row).agg(F.collect_set("start").alias("starts")).select(
        *row, firsts.alias("firsts"), lasts.alias("lasts"), F.lit(False).alias("copy")).union(
        found.where("copy").select(*row, nowhere, nowhere, F.lit(True)))
    cuts = write_through(cuts, "cuts")

    @pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        none = np.array([], np.int32)
        rows = []
        for text, first, last, copy in zip(texts, firsts, lasts, copies):
            if copy is True or copy is np.True_:
                n = len(split_words(text))
                rows.append((n, n, ""))
            else:
                rows.append(cut_words(text, *((none, none) if first is None else (first, last)), window))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    # A condition on the numbers would otherwise be moved below the cut, which would then run twice for each text.
    cut = cut.asNondeterministic()
    kept = join_matching(keyed, cuts, row, "row_key").select("record", cut("text", "firsts", "lasts", "copy").alias("cut"))
    return kept.select(*[F.col("cut.text" if c == "text" else f"record.`{c}`").alias(c) for c in docs.columns],
                       "cut.n_words", "cut.n_removed")


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeats(docs, window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))
