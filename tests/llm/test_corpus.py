"""Test that document semi and anti joins return the same rows with and without broadcasting."""

import pytest

from squadledger.llm.corpus import semi_join_docs, select_with_doc_key, anti_join_docs
from squadledger.llm.execution import MAX_BROADCAST_KEYS_SETTING
from tests.support.compare import to_multiset
from tests.support.settings import CLUSTER_LIKE_CONF, changed_settings


@pytest.mark.parametrize("max_broadcast_keys", ["0", "100"])
def test_duplicate_join_keys_do_not_duplicate_or_drop_rows(spark, max_broadcast_keys):
    schema = "doc_id long, text string"
    docs_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (None, None), (2, "")], schema
    )
    keys_df = select_with_doc_key(
        spark.createDataFrame([(1, "a"), (None, None), (2, None)] * 3, schema)
    )
    with changed_settings(
        spark, CLUSTER_LIKE_CONF | {MAX_BROADCAST_KEYS_SETTING: max_broadcast_keys}
    ):
        assert to_multiset(semi_join_docs(docs_df, keys_df)) == {
            (1, "a"): 2,
            (None, None): 1,
        }
        assert to_multiset(anti_join_docs(docs_df, keys_df)) == {
            (1, "b"): 1,
            (2, ""): 1,
        }
