"""Tests for column functions on individual values. The malformed inputs are synthetic."""

import math
import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noteloom.functions import front_matter, markdown, text, vectors
from noteloom.functions.embedders import HashingEmbedder, embed
from noteloom.functions.tokenizers import BytePairTokenizer, WordTokenizer
from noteloom.functions.words import split_terms
from tests import by_hand
from tests.awkward import FRAGMENTS
from tests.support import evaluate_expression, vector

WINDOW_SIZES = {
    0: [],
    1: [1],
    1000: [1000],
    1001: [1001],
    1399: [1399],
    1400: [1000, 400],
    2000: [1000, 1000],
    2001: [1000, 1000, 1],
    2300: [1150, 1150],
    3200: [1066, 1066, 1066, 2],
}

NOTE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join)
BATCHES = st.lists(NOTE_TEXTS, min_size=40, max_size=60)
UTF8_EDGE_CASE_BYTES = st.sampled_from(
    list(b"a\r\n\x80\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4")
)
BATCH_TEST_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_title_is_the_first_level_one_heading(spark):
    cases = {
        "intro\n# One\n# Two": "One",
        "## Sub": None,
        "#tag": None,
        "": None,
        "#\n\nBody": "Body",
        "---\n# comment\na: 1\n---\n# Real": "comment",
        "\ufeff# One": None,
        "#  ": "",
        "#\xa0A\u2028B\x1f": "A\u2028B",
    }
    assert_expression_results(spark, markdown.title, cases)


def test_front_matter_is_converted_to_json(spark):
    cases = {
        "---\ntags: [a, b]\ndone: yes\n---": '{"done":true,"tags":["a","b"]}',
        "text\n---\nk: 1\nk: 2.0\n---": '{"k":2.0}',
        "---\n2024-01-02: 2024-01-03\nno: é\n~: 1\n---": (
            '{"2024-01-02":"2024-01-03","false":"é","null":1}'
        ),
        '---\nk: "\\ud83e\\udded"\n---': '{"k":"🧭"}',
        "---\n- a\n---": None,
        "---\n{}\n---": None,
        "---\nk: [\n---": None,
        "---\nday: 2024-13-45\n---": None,
        "---\nk: !!python/object/apply:os.getcwd []\n---": None,
        "---\nk: " + "[" * 5000 + "\n---": None,
        "---" + "\n" * 300_000 + "k: 1": None,
    }
    assert_expression_results(
        spark, lambda content: front_matter.properties(content).properties, cases
    )


def test_non_json_serializable_front_matter_is_flagged(spark):
    alias_bomb = "a0: &a0 [x]\n" + "\n".join(
        f"a{i + 1}: &a{i + 1} [*a{i}, *a{i}]" for i in range(40)
    )
    blocks = [
        "k: .nan",
        "k: [-.inf]",
        "k: !!set {a}",
        "k: !!binary AAEC",
        "k: &a [*a]",
        alias_bomb,
    ]
    cases = {f"---\n{block}\n---": True for block in blocks}
    assert_expression_results(
        spark, lambda content: front_matter.properties(content).unstorable, cases
    )


def test_extracts_link_offsets_targets_and_sections(spark):
    def format_links(content):
        links = markdown.links(content)
        return F.transform(
            links,
            lambda link: F.concat_ws("~", link.match_start, link.target, link.section),
        )

    cases = {
        "[[ A #part|alias]]": ["0~A~No Section"],
        "[[#part]] [[]] [[a]b]] [[open": [],
        "![[pic.png]]": ["1~pic.png~No Section"],
        "#\n[[A]][[A]][[a]]": [
            f"{n}~{t}~[[A]][[A]][[a]]" for n, t in zip((2, 7, 12), "AAa")
        ],
        "# H\n#todo\n[[A]]": ["10~A~todo"],
        "🧭" * 60 + "[[[A]]]": ["60~[A~No Section"],
        "[[A\n# B]] [[C]]": ["0~A~No Section", "10~C~B]] [[C]]"],
    }
    assert_expression_results(spark, format_links, cases)


@BATCH_TEST_SETTINGS
@given(notes=BATCHES)
def test_link_extraction_matches_reference(spark, notes):
    expected = [list(by_hand.links(note)) for note in notes]
    assert evaluate_expression(spark, markdown.links, notes) == expected


def test_link_extraction_scales_to_many_links(spark):
    note = (
        "".join(f"## Part {i}\n🧭 [[Note {i}]]\n" for i in range(20_000))
        + "[[" * 100_000
    )
    (links,) = evaluate_expression(spark, markdown.links, [note])
    offsets = [match.start() for match in re.finditer(r"\[\[Note", note)]
    assert [link["match_start"] for link in links] == offsets
    assert [link["section"] for link in links] == [f"Part {i}" for i in range(20_000)]


@BATCH_TEST_SETTINGS
@given(
    files=st.lists(
        st.lists(UTF8_EDGE_CASE_BYTES, max_size=4).map(bytes),
        min_size=200,
        max_size=300,
    )
)
def test_decoding_matches_python(spark, files):
    def reference_decode(content: bytes) -> str | None:
        try:
            return re.sub(r"\r\n?", "\n", content.decode())
        except UnicodeDecodeError:
            return None

    assert evaluate_expression(spark, text.decode, files) == [
        reference_decode(content) for content in files
    ]


def test_whitespace_handling_matches_between_spark_and_embedder(spark):
    texts = [f"a{chr(code_point)}İΣ" for code_point in [*range(1, 0x3100), 0xFEFF]]
    assert evaluate_expression(spark, text.word_count, texts) == [
        len(value.split()) for value in texts
    ]
    embeddings = evaluate_expression(
        spark, lambda col: embed(col, HashingEmbedder()), texts
    )
    assert embeddings == [by_hand.hash_embed(value) for value in texts]


@BATCH_TEST_SETTINGS
@given(notes=BATCHES)
@example(notes=["", " "])
@example(notes=["?!", "ΟΔΟΣ. İs x²"])
def test_terms_match_between_spark_and_arrow(spark, notes):
    arrow_terms = split_terms(pa.array(notes))
    terms_by_row = [[] for _ in notes]
    for row, term in zip(
        arrow_terms.rows, arrow_terms.distinct.take(arrow_terms.ids).to_pylist()
    ):
        terms_by_row[row].append(term)
    assert terms_by_row == evaluate_expression(spark, text.terms, notes)


def test_null_or_blank_text_has_null_embedding(spark):
    assert_expression_results(
        spark,
        lambda col: embed(col, HashingEmbedder(8)),
        {None: None, "": None, "\xa0\n": None},
    )


@pytest.mark.parametrize("kind", ["words", "subwords"])
def test_chunk_sizes(spark, kind):
    tokenizer = WordTokenizer() if kind == "words" else BytePairTokenizer(spark)
    texts = [" a" * num_tokens for num_tokens in WINDOW_SIZES]
    chunks_by_text = evaluate_expression(
        spark, lambda col: tokenizer.chunks(col, 1000), texts
    )
    assert [[len(chunk) // 2 for chunk in chunks] for chunks in chunks_by_text] == list(
        WINDOW_SIZES.values()
    )


@BATCH_TEST_SETTINGS
@given(notes=BATCHES, target=st.integers(1, 12))
def test_word_chunking_matches_reference(spark, notes, target):
    expected = [
        [*map("".join, by_hand.cut(by_hand.tokenize_words(note), target))]
        for note in notes
    ]
    assert (
        evaluate_expression(
            spark, lambda col: WordTokenizer().chunks(col, target), notes
        )
        == expected
    )


def test_counts_subword_tokens_in_large_texts(spark):
    sentence = "It's naïve, isn't it?\n\n  Yes 🧭."
    texts = [sentence, sentence * 20_000, " " * 1_200_000]
    single_count, repeated_count, space_count = evaluate_expression(
        spark, BytePairTokenizer(spark).count, texts
    )
    assert (repeated_count, space_count) == (20_000 * single_count, 1_200_000)


def test_tokenization_is_independent_of_text_length(spark):
    # Regular expression engines with different Unicode versions disagree on this letter.
    line = "a\u088f's <|unused|>\n"
    single_count, repeated_count = evaluate_expression(
        spark, BytePairTokenizer(spark).count, [line, line * 40_000]
    )
    assert repeated_count == 40_000 * single_count


def test_vector_validation(spark):
    valid = [vector(), vector(1.0, -3e38)]
    invalid = [None, [], [1.0], vector(1.0) + [0.0], [None] * 64]
    invalid += [vector(1.0, value) for value in (None, math.nan, math.inf, -math.inf)]
    flags = evaluate_expression(
        spark, lambda col: vectors.is_valid_vector(col, 64), valid + invalid
    )
    assert flags == [True] * len(valid) + [False] * len(invalid)
