"""Which texts are JSON objects, and what their ``value`` is."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions import payload_keys, payload_value, value_json_type

OBJECTS = {
    '{"value":1}': (["value"], "number"), ' {"value": "x"}\n': (["value"], "string"), '{"value":null}': (["value"], "null"), "{}": ([], None),
    '{"a":{"value":1}}': (["a"], None), '{"value":1,"value":[2]}': (["value", "value"], "array"), '{"value":{"b":"]}"}}': (["value"], "object"),
    '{"value":true,"é":"ü"}': (["value", "é"], "boolean"), '{"value":-1.5e-3}': (["value"], "number"),
}
OTHERS = [
    '{"value":1}]', '{"value":1}] x', '{"value":1}}', '{"value":1} x', '{"value":1},{"value":2}', '{"value":1}{"value":2}', '{"value":1},"b":2',
    '{"value":NaN}', '{"value":Infinity}', "{'value':1}", "{value:1}", '{"value":1,}', '{"value":01}', '{"value":1', '{"value"}', "[1]", '["value"]', "1", '"value"', "null", "", " ", None,
]


@pytest.mark.parametrize("kind", ["keys", "value"])
def test_only_one_whole_object_counts(spark, kind):
    texts = [*OBJECTS, *OTHERS]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, p string")
    p = F.col("p")
    found = {r.i: r.x for r in rows.select("i", (payload_keys(p) if kind == "keys" else value_json_type(payload_value(p))).alias("x")).collect()}
    assert found == {i: OBJECTS.get(t, (None, None))[kind == "value"] for i, t in enumerate(texts)}
