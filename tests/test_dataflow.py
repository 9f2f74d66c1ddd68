
import pytest

from ledgerline.plans import dataflow as P
from tests.oracle import assert_same

CASES = [
    (P.split_words_job, P.SPLIT_WORDS_SQL),
    (P.user_flat_map_job, P.USER_FLAT_MAP_SQL),
    (P.word_pairs_job, P.WORD_PAIRS_SQL),
    (P.word_count_job, P.WORD_COUNT_SQL),
    (P.write_text_lines_job, P.WRITE_TEXT_LINES_SQL),
    (P.count_log_lines_job, P.COUNT_LOG_LINES_SQL),
    (P.lines_per_host_job, P.LINES_PER_HOST_SQL),
    (P.double_order_money_job, P.DOUBLE_ORDER_MONEY_SQL),
    (P.user_scalar_map_job, P.USER_SCALAR_MAP_SQL),
    (P.even_order_ids_job, P.EVEN_ORDER_IDS_SQL),
    (P.money_by_user_job, P.MONEY_BY_USER_SQL),
    (P.user_fold_job, P.USER_FOLD_SQL),
    (P.order_ids_by_user_job, P.ORDER_IDS_BY_USER_SQL),
    (P.order_records_by_user_job, P.ORDER_RECORDS_BY_USER_SQL),
    (P.distinct_order_kinds_job, P.DISTINCT_ORDER_KINDS_SQL),
    (P.total_order_money_job, P.TOTAL_ORDER_MONEY_SQL),
    (P.orders_by_money_job, P.ORDERS_BY_MONEY_SQL),
    (P.first_orders_job, P.FIRST_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck_sf, job, sql):
    assert_same(job(spark, data_dir), duck_sf, sql)


def test_text_sink_refuses_existing_folder(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from ledgerline.sources.text import text_sink
    target = str(tmp_path / "out")
    df = spark.createDataFrame([("(a,1)",)], "line string")
    text_sink(df, target)
    before = sorted(p.name for p in (tmp_path / "out").iterdir())
    with pytest.raises(AnalysisException):
        text_sink(spark.createDataFrame([("(b,2)",)], "line string"), target)
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == before
    assert [r.value for r in spark.read.text(target).collect()] == ["(a,1)"]
