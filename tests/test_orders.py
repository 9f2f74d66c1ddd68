import pytest


def test_numbers_are_truncated_not_rounded(spark):
    from ledgerline.functions.numbers import truncated_long
    rows = spark.createDataFrame([("12.9999999",), ("-12.9999999",), (" 3 ",), ("9223372036854775807",), (None,)], "n string")
    assert [r[0] for r in rows.select(truncated_long(rows.n)).collect()] == [12, -12, 3, 9223372036854775807, 0]


def test_broken_records(spark):
    """Made-up order messages, each broken or odd in its own way."""
    from ledgerline.operators import orders as O
    item = '{"goodsCount": 2, "goodsPrice": "3.9", "goodsType": "toy"}'
    payloads = [
        '{"detal": [%s]}' % item,
        '{"detal": [%s]} trailing' % item,
        '{"detal": [%s]}]' % item,
        '{"detal": [%s]}{"detal": []}' % item,
        '[{"detal": [%s]}]' % item,
        '{"detal": "[{}]"}',
        '{"detail": [%s]}' % item,
        '{"detal": {"0": %s}}' % item,
        '{"detal": [5, %s, null]}' % item,
        '{"detal": [{"goodsCount": 1e25, "goodsPrice": 1}]}',
        '{"detal": [{"goodsCount": "1x"}]}',
        '{"detal": [{"goodsCount": true}]}',
        '{"detal": []}',
        '', None,
    ]
    rows = spark.createDataFrame([("t", 0, i, p) for i, p in enumerate(payloads)],
                                 "topic string, topic_partition int, msg_offset long, payload string")
    rejects = {r.msg_offset: r.reason for r in O.order_rejects(rows).collect()}
    assert rejects == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "no_items", 6: "no_items",
                       7: "no_items", 10: "bad_number", 11: "bad_number", 13: "bad_json", 14: "bad_json"}
    items = sorted((r.msg_offset, r.item_pos, r.goods_count, r.goods_price, r.goods_type)
                   for r in O.explode_order_items(rows).collect())
    assert items == [(0, 0, 2, 3, "toy"), (8, 0, 0, 0, None), (8, 1, 2, 3, "toy"), (8, 2, 0, 0, None), (9, 0, None, 1, None)]


def test_clean_lines_of_odd_prices(spark):
    from ledgerline.operators import orders as O
    payloads = ['{"order_id": "a", "price": "12.9"}', '{"price": null}', '{"order_id": "b", "price": 1e25}',
                '{"order_id": "c", "price": "dear"}', '{"order_id": "d", "price": 1} x']
    rows = spark.createDataFrame([("t", 0, i, p) for i, p in enumerate(payloads)],
                                 "topic string, topic_partition int, msg_offset long, payload string")
    got = {r.msg_offset: (r.line, r.reason) for r in O.clean_order_lines(rows).collect()}
    assert got == {0: ("a,12", None), 1: ("null,0", None), 2: ("b,1.0E25", None), 3: (None, "bad_price"), 4: (None, "bad_json")}
