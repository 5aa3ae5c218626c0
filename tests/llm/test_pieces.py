import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from halfstar.llm import pieces
from halfstar.llm.piece_model import DEFAULT_MODEL, parse_model, read_model
from halfstar.sources.workspace import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def make_model_proto(algorithm: int, scores: dict[str, float]) -> ModelProto:
    proto = ModelProto()
    piece_types = ModelProto.SentencePiece
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = algorithm, True
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for value in range(256):
        proto.pieces.add(piece=f"<0x{value:02X}>", type=piece_types.BYTE)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text() | st.text(" \n=-.*aehtéж▁", max_size=60), max_size=20))
def test_token_ids_match_sentencepiece(model, library, texts):
    encoded = pieces.encode_texts(model, pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    decoded = pieces.decode_ids(model, encoded).to_pylist()
    assert decoded == [text.replace("▁", " ") for text in texts]


def test_merge_tie_breaking_matches_sentencepiece(model, library):
    runs = [unit * n for unit in (" ", "a", "=", "ha", "é") for n in range(1, 70)]
    texts = [template.format(run) for run in runs for template in ("{}", "x{}the")]
    assert pieces.encode_texts(model, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("algorithm", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_encoding_matches_sentencepiece_for_random_vocabularies(algorithm, seed):
    rng = random.Random(seed)
    vocabulary = [
        *"ab▁",
        *("".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(40)),
    ]
    scores = {piece: -float(rng.randint(1, 20)) for piece in vocabulary}
    model_bytes = make_model_proto(algorithm, scores).SerializeToString()
    processor = SentencePieceProcessor(model_proto=model_bytes)
    texts = ["".join(rng.choices("aaabb  é", k=rng.randint(0, 30))) for _ in range(300)]
    actual = pieces.encode_texts(parse_model(model_bytes), pa.array(texts)).to_pylist()
    assert actual == processor.encode(texts)


def test_rejects_unsupported_model():
    proto = make_model_proto(TrainerSpec.BPE, {"a": -1.0})
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalises text"):
        parse_model(proto.SerializeToString())


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "one", random_sentence(1, 200_000)]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    encoded = pieces.encode(docs, model, verify=True)
    assert "Exchange" not in get_physical_plan(encoded)
    result = (
        pieces.decode(encoded.drop("text"), model)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["text"] == texts and all(result["round_trip"])
    assert result["token_ids"] == [None, *library.encode(texts[1:])]
    assert result["n_tokens"] == [len(ids or []) for ids in result["token_ids"]]
    assert pieces.encode(docs.limit(0), model).isEmpty()


def test_decode_handles_special_and_invalid_token_ids(spark, model):
    token_id_lists = [[1, 415, 2], [3 + 0xFF], [32_000], [-1], [None], []]
    token_ids_df = create_local_dataframe(
        spark, enumerate(token_id_lists), "n INT, token_ids ARRAY<INT>"
    )
    decoded = [row.text for row in sorted(pieces.decode(token_ids_df, model).collect())]
    assert decoded == ["The", "\ufffd", None, None, None, ""]
