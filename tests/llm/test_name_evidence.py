import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from noteloom.llm.name_evidence import learn_names, find_person_names
from noteloom.llm.pii import pseudonymize_pii
from tests.llm.support import TEXT_SCHEMA, table
from tests.support import LARGE_TABLE_CONF, plan_of, recorded_writes, settings

# The key and all names and addresses here are synthetic test data.
KEY = b"a key for tests"
TEXT_WITH_NAME_CUES = "Torvald Okonkwo met Ysolde Brandvold and 张伟."
TEXT_WITHOUT_NAME_CUES = "Yesterday Ysolde Brandvold left. BRANDVOLD"
CHINESE_TEXT = "昨天李秀英女士见了张伟先生，李秀英很高兴。"
TEXT_WITH_EMAILS = (
    "Ask John Brandvold: john.brandvold@a.io, John_Brandvold7@b.io or info@brandvold.io"
)
TEXTS_WITHOUT_NAMES = [
    None,
    "",
    "Green Party said no. Quorble Flimwick is a heading.",
    "a green dress for the party",
    "周末很高兴，王国很大。 The word 周末 means weekend.",
]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    texts = [
        TEXT_WITH_NAME_CUES,
        TEXT_WITHOUT_NAME_CUES,
        TEXT_WITHOUT_NAME_CUES,
        CHINESE_TEXT,
        TEXT_WITH_EMAILS,
        *TEXTS_WITHOUT_NAMES,
    ]
    docs_df = table(spark, TEXT_SCHEMA, [(None, text) for text in texts])
    with recorded_writes() as writes:
        pseudonymized_df = pseudonymize_pii(
            docs_df.withColumn("people", docs_df.text), KEY
        )
    assert not re.search(
        "Python|Arrow|Pandas", "".join(map(plan_of, [*writes, pseudonymized_df]))
    )
    rows = pseudonymized_df.collect()
    assert len(rows) == len(texts)
    return {row.people: row.text for row in rows}


def test_learned_names_are_replaced_in_every_document(results):
    match = re.fullmatch(
        r"(\w+) (\w+) met (\w+) (\w+) and ([一-鿿]{2})\.", results[TEXT_WITH_NAME_CUES]
    )
    assert not any(name in TEXT_WITH_NAME_CUES for name in match.groups())
    assert (
        results[TEXT_WITHOUT_NAME_CUES]
        == f"Yesterday {match[3]} {match[4]} left. {match[4].upper()}"
    )


def test_chinese_names_keep_script_length_gender_and_coreference(results):
    pattern = r"昨天(.[芳娜敏静丽艳娟霞秀玲婷雪慧莹]{2})女士见了(.[伟强磊军勇杰涛超刚辉鹏斌浩峰])先生，\1很高兴。"
    female_name, male_name = re.fullmatch(pattern, results[CHINESE_TEXT]).groups()
    assert female_name not in CHINESE_TEXT and results[TEXT_WITH_NAME_CUES].endswith(
        f" {male_name}."
    )


def test_email_local_part_matches_owner_pseudonym(results):
    pattern = r"Ask (\w+) (\w+): (\S+)@\w\.io, (\S+)\d@\w\.io or [a-z]{4}@[a-z]{9}\.io"
    given_name, surname, dotted, underscored = re.fullmatch(
        pattern, results[TEXT_WITH_EMAILS]
    ).groups()
    assert (dotted, underscored) == (
        f"{given_name}.{surname}".lower(),
        f"{given_name}_{surname}",
    )
    assert not re.search("(?i)john|brandvold|info", results[TEXT_WITH_EMAILS])


def test_common_words_and_words_without_name_cues_are_unchanged(results):
    assert [results[text] for text in TEXTS_WITHOUT_NAMES] == TEXTS_WITHOUT_NAMES


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF], ids=["small", "huge"])
def test_name_evidence_matches_reference_counts(spark, limits):
    rng = random.Random(3)
    stems = [f"zu{a}{b}" for a in "bdfgk" for b in "aeiou"]

    def sample_word() -> str:
        index = rng.randrange(len(stems))
        return stems[index].title() if rng.random() > index / 120 else stems[index]

    lines = [
        [sample_word() if rng.random() > 0.02 else "met" for _ in range(6)]
        for _ in range(150)
    ]
    cue_counts = Counter()
    doc_freq = Counter(token for line in lines for token in set(line))
    for line in lines:
        windows = zip(["", *line], line, line[1:], [*line[2:], ""])
        cued_pairs = [
            (a, b) for x, a, b, y in windows if "met" in (x, y) and f"{a} {b}".istitle()
        ]
        cue_counts.update({part.lower() for pair in cued_pairs for part in pair})
    capitalised_ratios = {
        stem: doc_freq[stem.title()] / (doc_freq[stem.title()] + doc_freq[stem])
        for stem in cue_counts
    }
    expected_names = {
        stem: (cue_counts[stem], ratio)
        for stem, ratio in capitalised_ratios.items()
        if ratio >= 0.9
    }
    known_names = set(map(str.title, expected_names))
    names_by_doc = [
        sorted({" ".join(p) for p in pairwise(line) if known_names >= set(p)})
        for line in lines
    ]

    texts_df = table(spark, "doc long, text string", enumerate(map(" ".join, lines)))
    with settings(spark, limits):
        names_df = learn_names(texts_df)
        actual = find_person_names(texts_df, names_df).collect()
    assert 0 < len(expected_names) < len(cue_counts)
    assert {
        row.word: (row.cues, row.capitalised) for row in names_df.collect()
    } == expected_names
    assert dict(actual) == {
        doc: pairs for doc, pairs in enumerate(names_by_doc) if pairs
    }
