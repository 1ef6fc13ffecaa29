"""SentencePiece encoding and decoding for byte-fallback BPE models, exact, without running the merges.

A text's merge result is the only sequence of pieces in which every two neighbours would stay apart if they were
merged again on their own. So pieces are tried from left to right, longest first; a piece that doesn't stay apart
from the one before it gives way to a shorter one, and places from which no piece fits are not tried twice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import ship_package

SPACE = "▁"
# Pieces hold this sign only at their beginning, so no merge crosses the end of a part.
_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_MOST_PARTS = 250_000


class PieceModel:
    """A model file's pieces, how they merge, and the encodings of recently seen parts of texts."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.score, self.ids, self.bytes_of, self.byte_id = {}, {}, [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.byte_id[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_unknown(i) or model.is_control(i):
                self.bytes_of.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                self.ids[piece], self.score[piece] = i, model.get_score(i)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_id) != 256:
            raise ValueError("the model has no byte fallback")
        self.matcher = ahocorasick.Automaton()
        self.first, self.last = {}, {}
        self.early: set[str] = set()  # pieces that score higher than a part of them
        for piece in sorted(self.ids, key=len):
            halves = self.merge(piece, stop_at=2)
            if len(halves) == 2 and halves[0] + halves[1] != piece or len(halves) > 2:
                continue  # merging never makes this piece
            self._add_edges(piece, halves)
            self.matcher.add_word(piece, (len(piece) - 1, piece))
        self.shorter = {x: next((x[:n] for n in range(len(x) - 1, 0, -1) if x[:n] in self.first), None)
                        for x in self.first}  # the next piece to try at the same place
        self.matcher.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}

    def merge(self, text: str, stop_at: int = 1) -> list[str]:
        """Merge neighbours into the best-scoring piece, the leftmost first, until ``stop_at`` remain or none merge."""
        pieces = list(text)
        while len(pieces) > stop_at:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(pieces, pieces[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def _add_edges(self, piece: str, halves: list[str]) -> None:
        """What stands at the piece's two edges while it is merged, each with the score of the merge that ends it."""
        score = self.score[piece]
        for edges, half in ((self.first, halves[0]), (self.last, halves[-1])):
            before = edges[half] if len(piece) > 1 else []
            edges[piece] = [*before[:-1], *((x, score) for x, _ in before[-1:]), (piece, -np.inf)]
        if any(x in self.early or len(x) > 1 and self.score[x] <= score for x in halves if x != piece):
            self.early.add(piece)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters again gives the same two pieces."""
        if len(self.apart) >= _MOST_PARTS:
            self.apart.clear()
        self.apart[left, right] = apart = self._merge_apart(left, right)
        return apart

    def _merge_apart(self, left: str, right: str) -> bool:
        if left not in self.last or right not in self.first:  # a character outside the vocabulary never merges
            return True
        if left in self.early or right in self.early:
            return self.merge(left + right) == [left, right]
        score, ends, starts = self.score.get, self.last[left], self.first[right]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            across = score(a + b)
            if across is not None and across > a_ends and across >= b_ends:
                return False
            if a_ends == b_ends == -np.inf:
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def split(self, part: str) -> list[str]:
        """The pieces that merging ``part`` gives; a character outside the vocabulary is a piece of its own."""
        longest = list(part)
        for end, (before_end, piece) in self.matcher.iter(part):  # at each place, longer ones come later
            longest[end - before_end] = piece
        shorter, known, stay_apart = self.shorter, self.apart.get, self.stay_apart
        chosen: list[str] = []
        failed = at = 0
        size, before, piece = len(part), "", longest[0]
        while True:
            after = at + len(piece)
            if not failed >> after & 1 and (not before or (
                    apart if (apart := known((before, piece))) is not None else stay_apart(before, piece))):
                chosen.append(piece)
                if after == size:
                    return chosen
                at, before, piece = after, piece, longest[after]
                continue
            piece = shorter.get(piece)
            while piece is None:  # nothing fits here: give up the piece before
                failed |= 1 << at
                given_up = chosen.pop()
                at -= len(given_up)
                before, piece = chosen[-1] if chosen else "", shorter.get(given_up)

    def _encode_part(self, part: str) -> bytes:
        ids = []
        for piece in self.split(part):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_id[b] for b in piece.encode("utf-8", "surrogatepass"))
        if len(self.parts) >= _MOST_PARTS:
            self.parts.clear()
        self.parts[part] = packed = array("i", ids).tobytes()
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, without begin or end ids; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.int32)
        known, encode = self.parts.get, self._encode_part
        found = _PARTS.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([known(x) or encode(x) for x in found]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; the space that encoding puts first is dropped."""
        raw = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (the text that these ids stand for).

    ``model_path`` is a model file that every executor can read; it defaults to the 32k model in the folder
    that TOKENIZER_DIR names. Null and empty texts have no ids and decode to an empty text. Further columns pass
    through, but for earlier ones named like the two new ones, which are replaced.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ship_package(docs.sparkSession)
    docs = docs.drop("token_ids", "decoded")
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [model.encode(x) for x in batch.column(at).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(map(model.decode, ids), pa.string())],
                                                 names=[*batch.schema.names, "token_ids", "decoded"])

    schema = docs.withColumns({"token_ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(encode, schema)


def piece_ids(spark, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, with a digest of the text that they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
