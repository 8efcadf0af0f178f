"""SentencePiece encoding and decoding through a table of distinct chunks.

Where no piece of a model runs on past a word into the next white-space marker,
the text between such places is segmented independently of its neighbours. So
each distinct chunk (a word with its leading markers) is segmented once, and
the chunks' ids are joined back in their order in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

MARKER = "▁"
#: Characters of distinct chunks that a task's table holds before it starts anew.
TABLE_CHARS = 32 << 20

_CHUNK_END = re.compile(r"(?<=[^ ]) ")
_OUT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class ChunkTable:
    """The ids of every distinct chunk seen, for one model.

    A chunk is keyed without its first marker, which the model adds again.
    """

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = list(map(self._model.id_to_piece, range(self._model.get_piece_size())))
        self._starts = [piece.startswith(MARKER) for piece in pieces]
        keeps_spaces = "".join(self._model.encode("a  b", out_type=str)) == f"{MARKER}a{MARKER}{MARKER}b"
        self.splits = keeps_spaces and not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self._clear()

    def _clear(self) -> None:
        self._chars = 0
        # An empty text has no ids, but a marker at the end of one is a piece.
        self._ids: dict[str, tuple[int, ...]] = {"": (self._model.piece_to_id(MARKER),)}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if not self.splits:  # the model's pieces cross markers: the text is one chunk
            return self._model.encode(text)
        text = text.replace(MARKER, " ")
        chunks = _CHUNK_END.split(text) if "  " in text or text[0] == " " else text.split(" ")
        if self._chars > TABLE_CHARS:
            self._clear()
        ids = list(map(self._ids.get, chunks))
        if None in ids:
            self._segment({chunk for chunk, known in zip(chunks, ids, strict=True) if known is None})
            ids = map(self._ids.__getitem__, chunks)
        return list(chain.from_iterable(ids))

    def _segment(self, new: set[str]) -> None:
        """Segments chunks that the table lacks; those with one marker in one go, as each then has one piece that starts with it."""
        single = [chunk for chunk in new if chunk[0] != " "]
        ids = self._model.encode(" ".join(single))
        cuts = [at for at, piece in enumerate(ids) if self._starts[piece]] + [len(ids)]
        for chunk, (start, end) in zip(single, pairwise(cuts), strict=True):
            self._ids[chunk] = tuple(ids[start:end])
        for chunk in new.difference(single):
            self._ids[chunk] = tuple(self._model.encode(chunk))
        self._chars += sum(map(len, new)) + 64 * len(new)

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = False) -> DataFrame:
    """Encodes and decodes every text of ``docs`` with the model at ``model_path``.

    Returns doc_id, n_tokens and SHA-256 digests of the ids (decimal, joined by
    commas) and of the decoded text; with ``with_ids`` also the ids and the
    decoded text. A null text counts as empty and has no ids. Columns other than
    doc_id and text are not read; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            table = ChunkTable(file.read())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [table.encode(text or "") for text in part.column("text").to_pylist()]
                decoded = [table.decode(i) for i in ids]
                columns = {
                    "doc_id": part.column("doc_id").cast(pa.int64()),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": pa.array([_sha256(str(i)[1:-1].replace(" ", "")) for i in ids], pa.string()),
                    "decoded_sha256": pa.array(map(_sha256, decoded), pa.string()),
                }
                if with_ids:
                    columns |= {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(encoded, _OUT + (", ids array<int>, decoded string" if with_ids else ""))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every row of the documents table."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_model())
