"""The jobs on the small copy of the tables with nulls, repeated rows and repeated keys
(``<TEST_DATA_DIR>/odd``), compared with their expected-result SQL."""

import os

import pytest

from tessera.plans import digits, linkage, messages, recommend, reindex, spine, wine
from tests.compare import check

CASES = [
    (linkage.linkage_threshold_sweep, linkage.THRESHOLD_SWEEP_SQL, ["linkage_pairs"]),
    (linkage.linkage_profile_pivot, linkage.PROFILE_PIVOT_SQL, ["linkage_pairs"]),
    (recommend.aliases_clean, recommend.ALIASES_CLEAN_SQL, ["artist_aliases"]),
    (recommend.alias_conflicts, recommend.ALIAS_CONFLICTS_SQL, ["artist_aliases"]),
    (recommend.artist_play_totals, recommend.ARTIST_TOTALS_SQL, ["plays", "artist_aliases", "artists"]),
    (reindex.permutation_validate, reindex.VALIDATE_SQL, ["permutations"]),
    (reindex.sparse_matrix_build, reindex.SPARSE_BUILD_SQL, ["sparse_entries"]),
    (wine.wine_split_shuffled, wine.SPLIT_SQL, ["wine_samples"]),
    (wine.wine_histograms, wine.HISTOGRAMS_SQL, ["wine_samples"]),
    (wine.wine_pair_sweep, wine.PAIR_SWEEP_SQL, ["wine_samples"]),
    (spine.spine_nn_confusion, spine.NN_CONFUSION_SQL, ["spine_exams"]),
    (digits.digits_zip_labels, digits.ZIP_SQL, ["digit_images", "digit_labels"]),
    (digits.digits_dataset_shape, digits.DATASET_SHAPE_SQL, ["digit_images", "digit_labels"]),
    (digits.digits_quarantine, digits.QUARANTINE_SQL, ["digit_images", "digit_labels"]),
    (messages.messages_quarantine, messages.QUARANTINE_SQL, ["messages"]),
    (messages.listens_parse, messages.LISTENS_SQL, ["messages"]),
    (messages.messages_schema_profile, messages.SCHEMA_PROFILE_SQL, ["messages"]),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("fn,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, odd, fn, sql, tables):
    check(fn(spark, odd), sql, odd, tables)
