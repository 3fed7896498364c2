import pytest

from starloom.plans import invoices, sql
from starloom.plans.invoices import adjustment_lines
from starloom.sources import tables
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("job", ["client_invoice_lines", "invoice_adjustment_lines", "star_hours_reconciliation"])
def test_invoice_job_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(invoices, job)(spark, sf001), sf001, sql.statement(job))


def test_adjustments_do_not_depend_on_delivery(spark, sf0001):
    a, e, c = (f(spark, sf0001) for f in (tables.allocations, tables.time_entries, tables.entry_updates))
    assert adjustment_lines(a, e, c.limit(0)).count() == 0
    once = rows_of_spark(adjustment_lines(a, e, c).selectExpr("* except (hours_before, hours_after)", "round(hours_after, 6)"))
    twice = c.unionByName(c).orderBy("changed_at", "change_id")
    again = rows_of_spark(adjustment_lines(a, e, twice).selectExpr("* except (hours_before, hours_after)", "round(hours_after, 6)"))
    assert len(once) == len(again) and [r[:4] for r in once] == [r[:4] for r in again]
