from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gatecast.llm import queries
from gatecast.llm.piece_model import SPACE_MARKER, PieceType
from gatecast.llm.token_counts import WordPieceAutomaton, count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents, read_table_rows

SUBWORD_SETS = st.sets(st.text("ab#", min_size=1, max_size=5), max_size=25)


def greedy_tokenize(word, initial_pieces, continuation_pieces):
    n_tokens, vocabulary = 0, initial_pieces
    while word:
        match_length = max(
            (len(piece) for piece in vocabulary if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        word, n_tokens, vocabulary = (
            word[match_length:],
            n_tokens + 1,
            continuation_pieces,
        )
    return n_tokens


@given(
    SUBWORD_SETS,
    SUBWORD_SETS,
    st.lists(st.text("ab#", min_size=1, max_size=12), min_size=10),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    assert [automaton.count(word) for word in words] == [
        greedy_tokenize(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_counts_edge_case_texts_with_vocabulary_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n")
    automaton = WordPieceAutomaton.from_vocabulary_file(str(tmp_path / "vocab.txt"))
    cases = [
        ("abcdz,a a", 4, 7, 0),
        ("abcz! b", 3, 3, 3),
        ("a" + "b" * 200_000, 1, 200_001, 0),
    ]
    cases += [(None, 0, 0, 0), ("", 0, 0, 0), (" \n", 0, 0, 0), cases[0]]
    counts_df = count_tokens(
        make_documents(spark, [(None, case[0]) for case in cases]), automaton
    )
    assert_rows_equal(counts_df.drop("doc_id"), cases)


def test_word_piece_counts_query_matches_tokenizers_library(
    spark, small_tables, piece_model
):
    pieces = [
        piece
        for piece in piece_model.ids_of(PieceType.NORMAL)
        if piece.strip(SPACE_MARKER)
    ]
    wordpiece_tokens = {
        piece[1:] if piece[0] == SPACE_MARKER else f"##{piece}" for piece in pieces
    }
    wordpiece_tokens |= {piece for piece in pieces if len(piece) == 1}
    vocabulary = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *wordpiece_tokens])
    }
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        encoded = tokenizer.encode(text)
        expected.append(
            (doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0))
        )
    assert_rows_equal(queries.word_piece_counts(spark, small_tables), expected)
