"""Tests for tokenization, stemming, term matching and scoring."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmill.functions import porter, text
from moodmill.functions.emotions import EMOTIONS
from moodmill.operators.lexicon import to_matrix
from moodmill.operators.scoring import Scorer
from moodmill.operators.terms import Preprocessor, common_stems
from moodmill.operators.tracking import TermMatcher, configured_terms
from moodmill.reports.blind_spots import negated_shares
from moodmill.reports.posts import post_scores, word_hits
from moodmill.sources.tables import Tables
from moodmill.streaming.runner import start_writer, await_queries
from tests.brute_force import text as plain
from tests.brute_force.porter import stem
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows

# Examples from Porter's paper, followed by one for each extension to the algorithm.
KNOWN_STEMS = """
    caresses caress  ponies poni  cats cat  feed feed  agreed agre  plastered plaster  bled bled
    motoring motor  sing sing  conflated conflat  sized size  hopping hop  falling fall
    hissing hiss  failing fail  filing file  happy happi  relational relat  rational ration
    vietnamization vietnam  hopefulness hope  electrical electr  replacement replac
    adoption adopt  probate probat  rate rate  cease ceas  controll control  roll roll
    generalizations gener  oscillators oscil
    AS as  skies sky  Dying die  news news  ties tie  died die  spied spi  enjoy enjoy  spy spi
    radically radic  possibly possibl  hopefully hope  geology geolog  aged age
""".split()


def stem_tokens(spark, tokens):
    return (
        make_df(spark, "t ARRAY<STRING>", [(tokens,)])
        .select(porter.stem_all("t"))
        .first()[0]
    )


def apply(spark, column_fn, values):
    return [
        row[0]
        for row in make_df(spark, "v STRING", zip(values))
        .select(column_fn("v"))
        .collect()
    ]


def test_known_stems(spark):
    assert stem_tokens(spark, KNOWN_STEMS[::2]) == KNOWN_STEMS[1::2]


def test_stemmer_matches_reference_on_stacked_suffixes(spark):
    rng = random.Random(1)
    suffixes = [
        *porter.DOUBLE_SUFFIXES,
        *porter.DERIVATIONAL_SUFFIXES,
        *porter.RESIDUAL_SUFFIXES,
    ]
    suffixes += (
        "s sses ies ied eed ed ing y e ll ally logy sion tion ion at bl iz".split()
    )
    prefixes = (
        rng.choices("aeyyybtlswxzé𝒜İ", k=rng.randint(1, 6)) for _ in range(50_000)
    )
    tokens = [
        "".join(prefix + rng.choices(suffixes, k=rng.randint(0, 3)))
        for prefix in prefixes
    ]
    assert stem_tokens(spark, tokens) == [stem(token) for token in tokens]


def test_tokenizer_matches_unicode_letters_numbers_and_underscores(spark):
    assert apply(
        spark, text.tokens, ["Don't #stop-a_1 東京🙂été", "cafe\u0301s", "", None]
    ) == [
        ["Don", "t", "stop", "a_1", "東京", "été"],
        ["cafe", "s"],
        [],
        [],
    ]


def test_is_english_matches_en_as_whole_word_in_language_tag(spark):
    tags = ["en", "EN", "en-gb", "en_US", "eng", "", None]
    assert apply(spark, text.is_english, tags) == [True] * 3 + [False] * 4


def test_removes_stop_words_before_lowercasing_and_lemmatizes_stems_once(spark, scorer):
    posts_df = make_df(spark, "text STRING", [("The mice is doing the happy Gales",)])
    terms = scorer.preprocessor.with_terms(posts_df).first().term_list
    assert terms == ["the", "mouse", "do", "happi", "storm"]


def test_precomputed_stems_do_not_change_scores(tables, odd):
    scorer = tables.scorer(known_stems=common_stems(tables["stored_posts"], limit=40))
    assert_rows_equal(
        post_scores(tables["stored_posts"], scorer), plain.post_emotion_scores(odd)
    )


def test_scores_are_additive_and_independent_of_word_order(spark, scorer):
    texts = [
        "joy loved fear",
        "panic joy joy",
        "joy joy panic fear loved joy",
        "happy",
        None,
    ]
    scored_df = scorer.score(make_df(spark, "text STRING", zip(texts))).select(
        *EMOTIONS
    )
    first, second, combined, unmatched, null_text = collect_rows(scored_df)
    assert (
        combined
        == tuple(a + b for a, b in zip(first, second))
        == (0, 0, 0, 2, 4, 2, 4, 0, 1, 1)
    )
    assert unmatched == null_text == (0,) * 10


@pytest.mark.parametrize("max_inline", [1, 1000])
def test_stream_scoring_is_stateless(spark, tables, odd, workspace, max_inline):
    preprocessor = Preprocessor(tables["stop_words"], tables["lemma_forms"], max_inline)
    scorer = Scorer(preprocessor, to_matrix(tables["lexicon_entries"]), max_inline)
    writer = post_scores(tables.stream("stored_posts"), scorer).writeStream.format(
        "parquet"
    )
    query = start_writer(
        "scores", writer.option("path", workspace.path("scores")), workspace
    )
    await_queries(query)
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        spark.read.parquet(workspace.path("scores")), plain.post_emotion_scores(odd)
    )


def test_each_negator_has_its_own_scope(spark, scorer):
    negated_joy = {
        "no fear and no joy": 1,
        "no no no joy": 1,
        "cannot joy": 1,
        "never mind, joy": 0,
        "not one bit of joy": 0,
        "not this, joy isn't joy": 1,
        "no one two don’t one two joy joy": 1,
        "no notes one two joy": 0,
        "nothing but joy": 0,
    }
    posts_df = make_df(
        spark, "project STRING, text STRING", zip(negated_joy, negated_joy)
    )
    shares_df = negated_shares(posts_df, scorer).where("emotion = 'joy'")
    assert (
        dict(collect_rows(shares_df.select("project", "negated_score"))) == negated_joy
    )


def test_join_fallback_for_tables_too_large_to_inline_matches_reference(tables, odd):
    preprocessor = Preprocessor(
        tables["stop_words"], tables["lemma_forms"], max_inline=1
    )
    join_scorer = Scorer(
        preprocessor, to_matrix(tables["lexicon_entries"]), max_inline=1
    )
    assert_rows_equal(
        post_scores(tables["stored_posts"], join_scorer), plain.post_emotion_scores(odd)
    )
    assert_rows_equal(
        word_hits(tables["stored_posts"], join_scorer), plain.emotion_word_hits(odd)
    )


@pytest.mark.parametrize("max_inline", [0, 100])
def test_search_term_requires_all_whole_words_in_any_order(spark, max_inline):
    configs_df = make_df(
        spark, "project STRING, search_terms STRING", [("p", "Storm-21, sea,, SEA")]
    )
    texts = ["21 STORM", "storm", "storms 21", "seaside", "sea sea storm 21", None]
    matcher = TermMatcher(configured_terms(configs_df), max_inline)
    matched_df = matcher.matching(make_df(spark, "text STRING", zip(texts)))
    assert dict(
        collect_rows(matched_df.select("text", F.sort_array("matches.term")))
    ) == {
        "21 STORM": ["storm 21"],
        "sea sea storm 21": ["sea", "storm 21"],
    }


def test_reads_lexicon_from_tsv(spark, tmp_path):
    (tmp_path / "lexicon.tsv").write_text(
        "awe\tfear\t1\nawe\tjoy\t\nnull\tjoy\t1\n\tjoy\t1\n"
    )
    matrix_df = to_matrix(Tables(spark, str(tmp_path)).lexicon_entries())
    assert collect_rows(matrix_df) == [("awe", 0, 0, 0, 1, 0, 0, 0, 0, 0, 0)]


def test_duplicate_lexicon_pair_raises_before_scoring(spark, scorer):
    entries_df = make_df(
        spark, "lexicon_entries", [("awe", "fear", 1), ("awe", "fear", 1)]
    )
    with pytest.raises(PySparkException, match=r"\(awe, fear\) more than once"):
        Scorer(scorer.preprocessor, to_matrix(entries_df))
