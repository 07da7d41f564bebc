"""Tests that jobs produce the same tables when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_sql
from tillstar.jobs import sql
from tillstar.jobs.merge import merge_fact_sales
from tillstar.jobs.star import staging_to_star
from tillstar.jobs.wide_table import flatten_star
from tillstar.sources.warehouse import Warehouse


class FlakySource(Warehouse):
    """A warehouse whose scan tasks fail on their first attempt, after emitting their rows."""

    def read(self, table):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

        return super().read(table).mapInArrow(fail_first_attempt, table.schema)


@pytest.mark.parametrize(
    "job, statement",
    [
        (staging_to_star, sql.NEW_STAR_SIZES),
        (merge_fact_sales, sql.MERGED_SALES),
        (flatten_star, sql.WIDE_SALES),
    ],
    ids=["build", "merge", "salted joins"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward, no_shortcuts, job, statement
):
    assert_matches_sql(job(spark, FlakySource(spark, awkward)), statement, awkward)
