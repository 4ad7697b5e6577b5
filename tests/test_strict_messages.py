"""Messages that only look like JSON objects decode to nothing. All values are made up."""

import pytest

from paylens.sources.messages import decode_messages, field_types
from tests.rows import messages

GOOD = '{"transaction_id": "T1", "amount": 5.5, "status": "SUCCESS"}'


@pytest.mark.parametrize("value", [
    "{'transaction_id': 'T1'}", GOOD + " tail", GOOD + "," + GOOD, GOOD + GOOD, '{"transaction_id": "T1", "amount": NaN}',
    "[" + GOOD + "]", "7", "", "null"])
def test_text_that_is_not_one_object_gives_nulls(spark, value):
    row = decode_messages(messages(spark, [("k", value, 0, 1, "2025-01-01 00:00:00")])).first()
    assert row.transaction_id is None and row.amount is None and row.status is None


@pytest.mark.parametrize("amount", ['"5.5"', '"Infinity"', '"NaN"', "null"])
def test_an_amount_that_is_no_number_keeps_the_other_fields(spark, amount):
    value = f'{{"transaction_id": "T1", "amount": {amount}, "status": "SUCCESS"}}'
    row = decode_messages(messages(spark, [("k", value, 0, 1, "2025-01-01 00:00:00")])).first()
    assert (row.transaction_id, row.amount, row.status) == ("T1", None, "SUCCESS")


def test_field_types_tell_what_the_decoder_loses(spark):
    value = ('{"transaction_id": 7, "customer_id": null, "amount": "5", "status": "", "transaction_time": "01/02/2025 10:00", '
             '"updated_at": "2025-02-01T10:00:00Z", "channel": {"a": [1]}, "tags": [], "Amount": 1.5, "ok": true}')
    topic = messages(spark, [("k", v, 0, i, "2025-01-01 00:00:00") for i, v in enumerate([value, "[1]", None, "{}"])])
    first, *unreadable, empty = [r.found for r in topic.orderBy("offset").select(field_types().alias("found")).collect()]
    assert {(f.field, f.type, f.lost) for f in first} == {
        ("transaction_id", "number", True), ("customer_id", "null", False), ("amount", "string", True), ("status", "string", False),
        ("transaction_time", "string", True), ("updated_at", "string", False), ("channel", "object", True), ("tags", "array", True),
        ("Amount", "number", True), ("ok", "boolean", True), ("order_date", "absent", False)}
    assert unreadable == [None, None]
    assert len(empty) == 7 and {(f.type, f.lost) for f in empty} == {("absent", False)}
