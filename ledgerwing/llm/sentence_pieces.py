"""Encode text as SentencePiece ids and decode it back. Neither operation requires a shuffle."""

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerwing.llm.arrays import to_list_array, list_lengths, per_text_streamed
from ledgerwing.llm.piece_model import CONTROL, SPACE_MARK, UNKNOWN, PieceModel
from ledgerwing.llm.segments import (
    BoundedCache,
    split_segments,
    read_tokenizer_file,
    sum_per_text,
    utf8_bytes,
)
from ledgerwing.llm.viterbi import ViterbiSegmenter

UNKNOWN_TEXT = " ⁇ "


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each full ``text`` as ``piece_ids``, with a ``lossless`` flag for exact round trips.

    Null or empty text produces no pieces and is lossless. No BOS or EOS id is added. Rows are
    encoded independently. Existing output columns are replaced and all others pass through.

    The ids match the ``sentencepiece`` library, with two exceptions that preserve more of the
    text. A literal U+2581 is encoded as bytes where the library would turn it into a space, and a
    model without byte fallback emits one unknown id per unknown character, not one per run.
    """
    encoder = PieceEncoder(PieceModel.parse(read_tokenizer_file(model_file)))
    encoded = per_text_streamed(encoder, "piece_ids array<int>, lossless boolean")
    fields = {name: F.col("piece_ids")[name] for name in ("piece_ids", "lossless")}
    return docs.withColumn("piece_ids", encoded).withColumns(fields)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``piece_ids`` into ``text``, replacing that column if it exists.

    A null or empty array decodes to an empty string, and control ids are skipped. A null, unknown
    or out-of-range id decodes to U+2047 surrounded by spaces. Invalid UTF-8 decodes to U+FFFD.
    """
    decoder = PieceDecoder(PieceModel.parse(read_tokenizer_file(model_file)))

    def decode(ids: pa.Array) -> pa.Array:
        return decoder(ids)

    return df.withColumn("text", F.arrow_udf(decode, "string")("piece_ids"))


class PieceDecoder:
    """Decodes lists of piece ids into text."""

    def __init__(self, model: PieceModel) -> None:
        self.unknown = model.kinds.index(UNKNOWN)
        self.lead = " " * model.adds_space
        piece_bytes = [piece.encode() for piece in model.pieces]
        piece_bytes[self.unknown] = UNKNOWN_TEXT.encode()
        for id_ in model.ids_of(CONTROL).values():
            piece_bytes[id_] = b""
        for byte, id_ in model.byte_ids().items():
            piece_bytes[id_] = bytes([byte])
        self.spellings = pa.array(piece_bytes, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown)
        data, piece_offsets = utf8_bytes(self.spellings.take(ids))
        offsets = piece_offsets[np.append(0, np.cumsum(list_lengths(id_lists)))]
        texts = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(offsets)
        )
        return pa.array([text.removeprefix(self.lead) for text in texts], pa.string())


class PieceEncoder:
    """Encodes text as lists of piece ids, first splitting at boundaries that no piece spans."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.decoder = PieceDecoder(model)
        segmenter = ViterbiSegmenter(model)
        self.paths = BoundedCache(
            lambda segment: array("i", segmenter.best_path(segment)).tobytes()
        )
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in segmenter.ids for pair in pairwise(piece.encode())
        }:
            self.may_cut[pair] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = split_segments(self._prepared(texts), self.may_cut)
        paths = [self.paths[segment] for segment in segments.distinct]
        lengths = np.fromiter(map(len, paths), np.int64) // 4
        ids_by_segment = to_list_array(
            np.frombuffer(b"".join(paths), np.int32), lengths
        )
        flat_ids = ids_by_segment.take(segments.places).flatten()
        ids = to_list_array(flat_ids, sum_per_text(segments, lengths))
        lossless = pc.equal(self.decoder(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])

    def _prepared(self, texts: pa.Array) -> pa.Array:
        if self.model.rewrites_text:
            processor = SentencePieceProcessor(model_proto=self.model.serialized)
            normalized = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()], pa.string()
            )
            return pc.replace_substring(normalized, SPACE_MARK, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", self.decoder.lead)
        return pc.binary_join_element_wise(prefix, texts, "")
