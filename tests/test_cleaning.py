import pytest

from ledgerline.operators import cleaning
from ledgerline.plans import batch
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_clean_transactions_match_sql(spark, folder):
    b = batch.TransactionBatch.from_warehouse(spark, folder)
    assert_same_rows(b.clean, duck_for(folder), cleaning.CLEAN_TRANSACTIONS_SQL)


def test_rejected_transactions_match_sql(spark, folder):
    b = batch.TransactionBatch.from_warehouse(spark, folder)
    assert_same_rows(b.rejected, duck_for(folder), cleaning.REJECTED_TRANSACTIONS_SQL)


def test_deduplicate_matches_sql(spark, folder):
    b = batch.TransactionBatch.from_warehouse(spark, folder)
    assert_same_rows(b.deduplicated, duck_for(folder), cleaning.DEDUPLICATE_TRANSACTIONS_SQL)


def test_null_profile_matches_sql(spark, folder):
    assert_same_rows(batch.null_profile(spark, folder), duck_for(folder), cleaning.NULL_PROFILE_SQL)


def test_clean_plus_rejected_is_raw(spark, folder):
    b = batch.TransactionBatch.from_warehouse(spark, folder)
    assert b.clean.count() + b.rejected.count() == b.raw.count()


def test_deduplicate_is_idempotent(spark, small_dir):
    b = batch.TransactionBatch.from_warehouse(spark, small_dir)
    once = b.deduplicated
    twice = cleaning.deduplicate(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
