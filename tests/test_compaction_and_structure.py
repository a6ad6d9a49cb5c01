import pytest
from quarry.operators.structure import paths, profile_json


@pytest.mark.parametrize("text", [None, "", "7", "[{}]", '{"a": 1} x', '{"a": NaN}', "{'a': 1}", '{"a":' * 200_000])
def test_other_texts_have_no_paths(text):
    assert not paths(text)


def test_structure_of_json_objects(spark):
    # Lines made up for the test.
    lines = [("f1", '{"a": [1, 2.0, {"B c": null}], "a b": {"x": true}}'), ("f2", '{"a": "t", "a": [[1]]}'), ("f2", '{"a": []}'),
             (None, '{"a": 1' + "0" * 5000 + "}"), ("f3", "{broken")]
    found = {(r["path"], r["type"]): (r["occurrences"], r["lines"], r["files"])
             for r in profile_json(spark.createDataFrame(lines, "src string, line string"), "line", "src").collect()}
    assert found == {
        ("a", "array"): (3, 3, 2), ("a", "integer"): (1, 1, 0), ("a[]", "integer"): (1, 1, 1), ("a[]", "decimal"): (1, 1, 1),
        ("a[]", "object"): (1, 1, 1), ("a[].B c", "null"): (1, 1, 1), ("a[]", "array"): (1, 1, 1), ("a[][]", "integer"): (1, 1, 1),
        ("a b", "object"): (1, 1, 1), ("a b.x", "boolean"): (1, 1, 1)}
