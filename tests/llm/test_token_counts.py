from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cardlake.llm.token_counts import WordPieceAutomaton, count_tokens, read_word_pieces
from cardlake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    generate_random_text,
)

pieces = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4)
)


def count_tokens_greedy(word: str, vocabulary: set[str]) -> int:
    count = 0
    while word:
        prefix = "##" if count else ""
        match_lengths = [
            length
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, count = word[max(match_lengths) :], count + 1
    return count


@settings(max_examples=1000, deadline=None, database=None)
@given(st.sets(pieces, min_size=4), st.text("ab", min_size=1, max_size=12))
def test_automaton_count_matches_greedy_reference(vocabulary, word):
    assert WordPieceAutomaton(vocabulary).count(word) == count_tokens_greedy(
        word, vocabulary
    )


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n", encoding="utf-8")
    assert (
        WordPieceAutomaton(read_word_pieces(tmp_path / "vocab.txt")).count("unable")
        == 2
    )


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        "Don't—stop, ##now: a+b=c_d!",
        "ab" * 150,
        generate_random_text(Random(1), 100_000),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]

    actual = count_tokens(
        create_documents_df(spark, rows, "n_tokens"), vocabulary
    ).collect()

    assert [(row.doc_id, row.text) for row in actual] == rows
    assert preserves_extra_columns(actual)
    for row in actual:
        encoding = tokenizer.encode(row.text or "")
        expected = len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == expected


def test_handles_empty_input_and_empty_vocabulary(spark):
    assert count_tokens(create_documents_df(spark, []), ["a"]).collect() == []
    assert (
        count_tokens(create_documents_df(spark, [(1, "a b")]), []).first().n_unknown
        == 2
    )
