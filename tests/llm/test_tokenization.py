import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ogive.llm import queries
from ogive.llm.piece_model import AhoCorasickAutomaton, PieceModel
from ogive.llm.texts import TextBatch
from ogive.llm.tokenization import TokenDecoder, Encoder, decode, encode
from ogive.llm.vocabularies import PIECE_MODEL_FILE, TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, column, documents

# Appending this protobuf field to a model file sets its type to unigram without changing the pieces or scores.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return TokenizerFile.read(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.content)


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), TokenDecoder(model)


@given(
    st.sets(st.text("ab", min_size=1, max_size=4), max_size=8),
    st.text("abc", max_size=12),
)
def test_output_links_list_all_pieces_ending_at_each_position(pieces, text):
    piece_ids = {piece: i for i, piece in enumerate(pieces)}
    automaton = AhoCorasickAutomaton(piece_ids, [0.0] * len(piece_ids))
    state = 0
    for end, character in enumerate(text, 1):
        state = automaton.step(state, character)
        link, matched_ids = automaton.outputs[state], []
        while link:
            matched_ids.append(link[0])
            link = link[-1]
        assert matched_ids == [
            piece_ids[text[start:end]]
            for start in range(end)
            if text[start:end] in piece_ids
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30) | st.text("ab te=-\n▁é", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_sentencepiece_and_round_trip(codec, library, texts):
    token_ids = codec[0](TextBatch(pa.array(texts)))
    assert token_ids.to_pylist() == library.encode(texts)
    assert codec[1](token_ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_non_canonical_segmentation_is_optimal_and_matches_unigram_model(
    model, library
):
    non_canonical_model = PieceModel(model.content, canonical=False)
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=model.content + UNIGRAM_MODEL_TYPE_BYTES
    )

    def compute_best_score(word):
        splits = (
            (library.piece_to_id(word[:end]), word[end:])
            for end in range(1, len(word) + 1)
        )
        return max(
            (
                library.get_score(piece_id) + compute_best_score(suffix)
                for piece_id, suffix in splits
                if piece_id
            ),
            default=0,
        )

    words = ("unbelievable", "unbelief", "un", "tokenization", "étrange", "Mississippi")
    for word, token_ids in zip(
        words, non_canonical_model.segment(["▁" + word for word in words]), strict=True
    ):
        assert sum(library.get_score(token_ids)) == compute_best_score("▁" + word)
        assert token_ids == unigram.encode(word)


def test_edge_case_texts_round_trip_through_spark(spark, model, library):
    encoded_df = encode(documents(spark, EDGE_CASE_TEXTS), model).withColumn(
        "decoded", decode("token_ids", model)
    )
    for text, row in zip(
        EDGE_CASE_TEXTS, collect_sorted_by_id(encoded_df), strict=True
    ):
        assert row["token_ids"] == library.encode(text or "") and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert (
            row["round_trip"]
            == (row["decoded"] == (text or ""))
            == ("▁" not in (text or ""))
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, None, 2],
        [partial_utf8_id],
        [*hello_ids, 10**6, -1],
    ]
    decoded_df = spark.createDataFrame(
        enumerate(id_lists), "id int, ids array<int>"
    ).withColumn("text", decode("ids", model))
    assert column(decoded_df, "text") == [
        "",
        "",
        "Hello",
        "�",
        library.decode([*hello_ids, 0, 0]),
    ]


def test_sentencepiece_tokens_query_encodes_all_documents(
    spark, small_data_dir, corpus, library
):
    rows = collect_sorted_by_id(queries.sentencepiece_tokens(spark, small_data_dir))
    assert [row["token_ids"] for row in rows] == library.encode(
        [document["text"] for document in corpus]
    )
    assert all(row["round_trip"] for row in rows)
