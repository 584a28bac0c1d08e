"""Tests for WordPiece token counts against naive greedy matching and the `tokenizers` library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from courtform.llm import queries
from courtform.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    read_word_pieces,
)
from courtform.llm.tokenizer import get_tokenizer_path
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    with_clashing_columns,
)


def greedy_token_count(word: str, pieces: set[str]) -> int:
    count = 0
    while word:
        prefix = "##" if count else ""
        match_lengths = [
            length
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in pieces
        ]
        if not match_lengths:
            return 0
        word, count = word[match_lengths[-1] :], count + 1
    return count


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), min_size=4),
    st.lists(st.text("ab", min_size=1, max_size=12)),
)
def test_automaton_matches_greedy_token_count(pieces, words):
    automaton = WordPieceAutomaton(pieces)
    assert list(map(automaton.count, words)) == [
        greedy_token_count(word, pieces) for word in words
    ]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\nz\n##z\n##zzz\n,\n")
    rows = [
        (1, None),
        (2, ""),
        (None, "unaffable,\n unaffablex"),
        (3, "z zz"),
        (3, "z zz"),
        (4, "z" * 300_003),
    ]
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    counts_df = count_tokens(
        with_clashing_columns(make_documents_df(spark, rows)), pieces
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and counts_df.first().counted == "mine"
    )
    assert counts_df.select("n_words", "n_tokens", "n_unknown").collect() == [
        (0, 0, 0),
        (0, 0, 0),
        (3, 5, 1),
        (2, 3, 0),
        (2, 3, 0),
        (1, 100_003, 0),
    ]


def test_query_matches_word_piece_tokenizer(spark, small_dir):
    pieces = ["[UNK]", *read_word_pieces(get_tokenizer_path(queries.WORD_PIECE_SOURCE))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = (
        queries.word_piece_counts(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(actual) == {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in texts
    }


def test_invalid_utf8_byte_counts_as_unknown_token(spark):
    # Deliberately invalid UTF-8: "a", a space and the byte 0xFF.
    df = spark.range(1).selectExpr("string(X'6120FF') AS text")
    assert count_tokens(df, ["a"]).drop("text").collect() == [(2, 2, 1)]
