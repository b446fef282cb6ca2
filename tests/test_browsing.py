import json

from noteloom.plans import browsing
from noteloom.schemas import NOTES, SAVED_FILTERS, SECTIONS
from tests import by_hand
from tests.support import load, collect_sorted_tuples


def test_sample_size_and_seed_are_configurable(spark, sample_dir):
    ids = [note["id"] for note in load(sample_dir, NOTES)]
    ids.sort(key=lambda note_id: by_hand.md5(f"7{note_id}"))
    sampled_df = browsing.random_notes(spark, sample_dir, size=3, seed=7)
    assert collect_sorted_tuples(sampled_df, "draw", "note_id") == list(
        enumerate(ids[:3], 1)
    )
