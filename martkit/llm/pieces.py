"""SentencePiece encoding and decoding on the tokenizers library.

A SentencePiece model file is a protobuf message.  It is read here field by
field and rebuilt as a tokenizer of the tokenizers library, whose batch calls
can use several threads: the model's character normaliser, the metaspace marker
for spaces, the pieces with their scores and the bytes for unknown characters.
Both kinds of model are supported, unigram and byte-pair.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from struct import unpack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from martkit.llm.common import small_batches, table

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)  # kinds of pieces in the file
_UNIGRAM, _BPE = 1, 2  # kinds of models


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 2: None, 5: 4}[wire]
        size = varint() if size is None else size
        yield number, message[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says, with the format's defaults."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = _UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    fewer_spaces: bool = True
    escaped_spaces: bool = True
    space_after: bool = False
    unknown_surface: str = " ⁇ "

    @classmethod
    def parse(cls, message: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(message):
            if number == 1:
                piece = dict(_fields(value))
                score = unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, _NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, _UNIGRAM)
                model.space_after = bool(trainer.get(24, 0))
                model.byte_fallback = bool(trainer.get(35, 0))
                model.unknown_surface = trainer.get(44, model.unknown_surface.encode()).decode()
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.fewer_spaces, model.escaped_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        if model.kind not in (_UNIGRAM, _BPE) or model.space_after or not model.escaped_spaces:
            raise ValueError("only unigram and byte-pair models with leading space markers are supported")
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a third, best score first."""
        known = {p: (-score, n) for n, (p, score, kind) in enumerate(self.pieces) if kind in (_NORMAL, _USER)}
        pairs = [
            (*rank, piece[:cut], piece[cut:])
            for piece, rank in known.items()
            for cut in range(1, len(piece))
            if piece[:cut] in known and piece[cut:] in known
        ]
        return [pair[2:] for pair in sorted(pairs, key=lambda pair: pair[:2])]

    def tokenizer(self) -> Tokenizer:
        unknown = next((n for n, p in enumerate(self.pieces) if p[2] == _UNKNOWN), None)
        if self.kind == _UNIGRAM:
            scored = [(piece, score) for piece, score, _ in self.pieces]
            made = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=self.byte_fallback))
        else:
            made = Tokenizer(
                models.BPE(
                    vocab={piece: n for n, (piece, _, _) in enumerate(self.pieces)},
                    merges=self.merges(),
                    unk_token=None if unknown is None else self.pieces[unknown][0],
                    fuse_unk=True,
                    byte_fallback=self.byte_fallback,
                )
            )
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.fewer_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE))
        made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if not any(SPACE in piece.lstrip(SPACE) for piece, _, kind in self.pieces if kind in (_NORMAL, _USER)):
            # No piece goes on past a word's end, so words can be encoded one by one.
            made.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
        parts = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        if unknown is not None:
            parts.insert(0, decoders.Replace(self.pieces[unknown][0], self.unknown_surface))
        made.decoder = decoders.Sequence(parts + [decoders.Strip(" ", 1, 0)] * self.dummy_prefix)
        return made


    def spellings(self) -> list[bytes]:
        """The bytes that each piece stands for."""
        plain = lambda piece: piece.replace(SPACE, " ").encode()
        spell = {_BYTE: lambda piece: bytes([int(piece[3:-1], 16)]), _UNKNOWN: lambda _: self.unknown_surface.encode()}
        return [spell.get(kind, plain)(piece) for piece, _, kind in self.pieces]


@lru_cache(maxsize=4)
def _tokenizer_of(model: bytes) -> Tokenizer:
    return PieceModel.parse(model).tokenizer()


@lru_cache(maxsize=4)
def _speller_of(model: bytes) -> Callable[[list[int]], bytes]:
    """Joins the bytes of pieces, which is all there is to decoding valid ones."""
    parsed = PieceModel.parse(model)
    bytes_of, prefix = parsed.spellings().__getitem__, b" " if parsed.dummy_prefix else b""
    return lambda ids: b"".join(map(bytes_of, ids)).removeprefix(prefix)


def encode_texts(df: DataFrame, model: bytes, text: str = "text", at_once: int = 50_000) -> DataFrame:
    """``df`` with the columns ``piece_ids`` and ``restored``.

    ``model`` is the content of a SentencePiece model file.  ``piece_ids`` are
    the ids of the text's pieces and ``restored`` tells whether decoding them
    gives the text back exactly (a text that itself holds the marker for
    spaces doesn't come back).  Both are NULL for a NULL text; an empty one has
    no pieces.  Texts are encoded in batches of about ``at_once`` bytes on as many
    threads as a task has cores.  Existing columns of those names are replaced.
    """
    df = df.drop("piece_ids", "restored")
    names, at = [*df.columns, "piece_ids", "restored"], df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        # Spark says here how many cores a task has; each thread beyond them only takes memory.
        os.environ.setdefault("RAYON_NUM_THREADS", os.environ.get("OMP_NUM_THREADS", "1"))
        tokenizer, spell = _tokenizer_of(model), _speller_of(model)
        for rows in small_batches(batches, at, at_once):
            group = rows.column(at).to_pylist()
            there = [one for one in group if one is not None]
            ids = [e.ids for e in tokenizer.encode_batch_fast(there, add_special_tokens=False)]
            same = iter([one.encode() == spell(own) for one, own in zip(there, ids)])
            each = iter([np.array(own, np.int32) for own in ids])
            restored = [None if one is None else next(same) for one in group]
            found = [None if one is None else next(each) for one in group]
            columns = [*rows.columns, pa.array(found, pa.list_(pa.int32())), pa.array(restored, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *added]))


def decode_texts(df: DataFrame, model: bytes, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``df`` with the column ``name``: the text that the pieces in ``ids``
    spell; NULL for NULL, and empty for none."""

    @F.pandas_udf(T.StringType())
    def decoded(column: pd.Series) -> pd.Series:
        tokenizer = _tokenizer_of(model)
        spell = lambda own: None if own is None else tokenizer.decode(list(own), skip_special_tokens=False)
        return column.map(spell)

    return df.withColumn(name, decoded(ids))


def verify_parity(model: bytes, texts: list[str]) -> None:
    """Raises unless the rebuilt tokenizer and the sentencepiece library encode
    and decode all ``texts`` alike."""
    original, rebuilt = SentencePieceProcessor(model_proto=model), _tokenizer_of(model)
    for one in texts:
        ids, own = original.encode(one), rebuilt.encode(one, add_special_tokens=False).ids
        if ids != own or original.decode(ids) != rebuilt.decode(own, skip_special_tokens=False):
            raise ValueError(f"the rebuilt tokenizer differs on {one[:100]!r}")


def model_content(path: str | None = None) -> bytes:
    """A model file's bytes; by default piece_bpe_32k.model of the folder that
    the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_checked(df: DataFrame, text: str = "text", path: str | None = None, probes: int = 200) -> DataFrame:
    """:func:`encode_texts` with a model file, after comparing ``probes`` of the
    texts with the sentencepiece library.  Of very long ones a stretch from anywhere
    in the text is compared."""
    model, size = model_content(path), 20_000
    start = 1 + F.pmod(F.xxhash64(text), F.greatest(F.length(text) - size + 1, F.lit(1)))
    chosen = df.where(F.col(text).isNotNull()).select(F.substr(text, start.cast("int"), F.lit(size))).limit(probes)
    verify_parity(model, [row[0] for row in chosen.collect()])
    return encode_texts(df, model, text)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_checked(docs).select("doc_id", F.size("piece_ids").alias("n_pieces"), "restored", "piece_ids")
