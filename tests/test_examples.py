"""Value counts and ranges set per feature, and the examples that break them."""

from __future__ import annotations

from loopwise.operators.contract import amend_contract, schema_contract
from loopwise.operators.examples import decode_examples, store_examples
from loopwise.session import new_work_folder


def test_counts_and_ranges_are_set_per_feature(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(1, [5.0], [1], ["a"]), (2, None, [1, 2], []), (3, [nan], [], ["a", "b"]), (4, [-1.0, 3.0], None, None), (5, [11.0], [9], ["b"])],
                                 "id long, x array<double>, n array<long>, t array<string>")
    contract = amend_contract(schema_contract(rows, ["x", "n", "t"]), {}, {}, {"x": (1, 1), "n": (1, None), "t": (None, 1)}, {"x": (0, 10), "n": (None, 5)})
    found = {r["id"]: tuple(r)[1:] for r in decode_examples(rows, contract).collect()}
    assert str(found.pop(3)) == str((nan, None, None, ["n", "t"], [], False))
    assert found == {1: (5.0, 1, "a", [], [], True), 2: (None, None, None, [], [], True), 4: (None, None, None, ["x"], ["x"], False),
                     5: (11.0, 9, "b", [], ["x", "n"], False)}


def test_valid_and_invalid_examples_are_replaced_together(spark):
    folder = new_work_folder(spark, "test-examples")
    first = store_examples(spark.createDataFrame([(1, True), (2, False)], "id long, valid boolean"), folder)
    second = store_examples(spark.createDataFrame([(3, True)], "id long, valid boolean"), folder)
    assert [tuple(r) for r in second.collect()] == [(3, True)] and first.count() == 2
