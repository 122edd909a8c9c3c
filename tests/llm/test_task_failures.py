"""Tests that operators return the same rows when the tasks reading their input fail and are retried."""

import pytest
from pyspark import TaskContext

from doctriage.llm import mixing, queries, simhash, substrings
from tests.support import rows


@pytest.mark.parametrize(
    "operator",
    [substrings.remove_repeats, simhash.near_duplicate_groups, mixing.plan_mix],
)
def test_operator_output_is_unchanged_by_task_retries(spark, small_folder, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    documents_df = queries.read(spark, small_folder, "documents")
    flaky_df = documents_df.mapInArrow(fail_first_attempt, documents_df.schema)
    rows.assert_same_rows(operator(flaky_df), operator(documents_df))
