"""Raw deliveries as comma-separated text with a header line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.operators import ingest
from churnwise.sources import raw as R
from test_golden import EXPECTED

# Made-up export of the golden lines, as a till would write it: header, \N for NULL.
LINES_CSV = '''row_num,transaction_id,transaction_time,user_id,item_id,quantity,value,location,product_category
1,100,03/01/2020 09:00,u1,1,2,10.0,L1,C1
2,100,03/01/2020 09:00,u1,2,4,20.0,L1,C2
3,101,03/07/2020 18:30,u1,1,6,30.0,L2,C1
4,102,03/31/2020 08:00,u1,3,9,99.0,L3,C3
5,200,03/10/2020 23:59,u2,1,1,5.0,L1,C1
6,300,03/11/2020 00:00,u3,2,3,7.5,L1,C2
7,400,1/1/2020 0:05,u4,4,2,8.0,\\N,C1
8,401,1/11/2020 7:00,u4,4,2,8.0,\\N,C1
9,500,02/01/2020 12:00,u5,5,1,4.0,L2,C2
10,501,not a date,u5,5,1,4.0,L2,C2
11,600,03/05/2020 10:00,u6,-1,5,50.0,L1,C1
12,601,03/20/2020 10:00,u6,6,1,1.0,L1,C1
13,601,03/20/2020 10:00,u6,7,1,1.0,L1,C1
14,\\N,03/02/2020 10:00,u7,1,1,2.0,L1,C1
15,700,03/25/2020 10:00,u7,1,1,2.0,L1,C1
16,900,03/03/2020 10:00,u9,1,1,1.0,L1,C1
17,901,03/03/2020 10:00,u10,1,lots,1.0,"S,1","Toys ""new"""
'''

USERS_CSV = """user_id,age,address,gender,user_type
u1,A,A,F,retail
u2,B,B,M,retail
u3,C,C,F,retail
u4,K,H,M,retail
u5,D,Z,F,retail
u6,E,E,M,retail
u7,F,F,F,retail
u8,G,G,M,retail
"""


def test_csv_delivery_reads_every_row_and_gives_golden_features(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(LINES_CSV, encoding="utf-8")
    (tmp_path / "users.csv").write_text(USERS_CSV, encoding="utf-8")
    lines = R.read_activity_lines(spark, str(tmp_path / "lines.csv"), fmt="csv")
    users = R.read_user_profiles(spark, str(tmp_path / "users.csv"), fmt="csv")
    assert lines.count() == 17 and users.count() == 8
    odd = lines.where(F.col("row_num") == 17).first()
    assert odd["quantity"] is None  # a malformed number becomes NULL, the row stays
    assert odd["location"] == "S,1" and odd["product_category"] == 'Toys "new"'
    assert lines.where(F.col("location").isNull()).count() == 2
    feats = feat.churn_features(ingest.with_parsed_time(lines), users)
    got = {r["user_id"]: (r["history_rows"], r["overall_rows"], r["churn"]) for r in feats.collect()}
    assert got == {u: (v[0], v[1], v[12]) for u, v in EXPECTED.items()}


@pytest.mark.parametrize("line_breaks", [False, True])
def test_line_ends_of_any_system_give_equal_rows(spark, tmp_path, line_breaks):
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        (tmp_path / name).write_bytes(USERS_CSV.replace("\n", end).encode())
    unix, windows = (R.read_user_profiles(spark, str(tmp_path / n), "csv", line_breaks=line_breaks).collect() for n in ("unix", "windows"))
    assert unix == windows and len(unix) == 8 and {r.user_type for r in unix} == {"retail"}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    header, *rows = USERS_CSV.splitlines(keepends=True)
    (tmp_path / "large.csv").write_text(header + "".join(rows) * 60_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        users = R.read_user_profiles(spark, str(tmp_path / "large.csv"), "csv")
        assert users.select(F.spark_partition_id()).distinct().count() > 1 and users.count() == 480_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
