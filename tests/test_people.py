from pyspark.sql import functions as F

from cairn.functions.payload import decode_person
from cairn.functions.text import is_one_object
from cairn.plans import people as p
from cairn.sources.records import person_json_records
from tests.compare import assert_same_rows, duck


def test_people_text_lines(spark, sf_mid):
    assert_same_rows(p.people_text_job(spark, sf_mid), duck(p.PEOPLE_TEXT_JOB_SQL, sf_mid))
    assert_same_rows(p.people_line_quarantine(spark, sf_mid), duck(p.PEOPLE_LINE_QUARANTINE_SQL, sf_mid))
    assert_same_rows(p.people_dynamic_schema_job(spark, sf_mid), duck(p.PEOPLE_DYNAMIC_SCHEMA_JOB_SQL, sf_mid))
    assert_same_rows(p.people_row_map(spark, sf_mid), duck(p.PEOPLE_ROW_MAP_SQL, sf_mid))


def test_people_json(spark, sf_mid):
    assert_same_rows(p.people_json_read_job(spark, sf_mid), duck(p.PEOPLE_JSON_READ_JOB_SQL, sf_mid))


def test_odd_person_lines(spark):
    # Lines made up for the test: tab before the age, third field, negative, unknown, no comma.
    rows = [(1, "Ana, 2"), (2, "Bo,\t3"), (3, " Cy , 99 ,x"), (4, "Di, -5"), (5, "Ed, unknown"), (6, "Fay"),
            (7, ""), (8, "Gus,")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r["line_id"]: (r["name"], r["age"], r["reason"]) for r in p.person_records(df).collect()}
    assert got[2] == ("Bo", 3, None) and got[3] == (" Cy ", 99, None) and got[4] == ("Di", -5, None)
    assert got[5][2] == "bad_age" and got[8][2] == "bad_age"
    assert got[6][2] == "too_few_fields" and got[7][2] == "too_few_fields"


def test_odd_person_json(spark):
    # Lines made up for the test covering each validity rule.
    rows = [(1, '{"name":"A","age":3}'), (2, '{"name":"B","age":"31"}'), (3, '{"name":"C","age":31.5}'),
            (4, '{"name":"D"}'), (5, '{"name":"F","age":5'), (6, '{"name":"G","age":5} x'),
            (7, ' { "age" : 6 , "name" : "H" , "city":"z"} '), (8, '{"name":"E","age":null}')]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r["line_id"]: (r["valid"], r["name"], r["age"]) for r in p.person_json_records(df).collect()}
    assert [k for k, v in sorted(got.items()) if v[0]] == [1, 4, 7, 8]
    assert got[7] == (True, "H", 6) and got[4] == (True, "D", None)


def test_publish_encodes_keys(spark, sf_small):
    out = p.person_message_publish_job(spark, sf_small)
    valid = p.people_json_read_job(spark, sf_small)
    assert out.count() == valid.count()
    # A made-up record whose name holds a quote and a backslash.
    df = spark.createDataFrame([(1, "O'Neil\\x", 7), (2, None, None)], "line_id long, name string, age long")
    keys = [r["key"] for r in p.encode_person_messages(df).orderBy("value").collect()]
    assert keys == ["{'name':'O\\'Neil\\\\x','age':7}", "{'name':null,'age':null}"]


def test_only_one_complete_object_counts(spark):
    # Made-up lines, most of them broken on purpose.
    texts = ['{"name":"a","age":1}', ' {"age":1} ', '{"name":"a","age":1} {"x":2}', '{"name":"a","age":1}}', "{'name':'a','age':1}",
             '{"name":"a"},{"age":1}', '[{"name":"a"}]', "null", "", '{"name":"a"', '{"a":"}{"}', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id int, value string")
    strict = rows.select("line_id", is_one_object(F.col("value")).alias("ok"), is_one_object(F.col("value"), True).alias("quoted")).collect()
    assert {x.line_id for x in strict if x.ok} == {0, 1, 10} and {x.line_id for x in strict if x.quoted} == {0, 1, 4, 10}
    assert {x.line_id for x in person_json_records(rows).filter("valid").collect()} == {0, 1, 10}
    assert {x.line_id for x in rows.select("line_id", decode_person("value").alias("d")).filter("d.decoded").collect()} == {0, 1, 4, 10}
