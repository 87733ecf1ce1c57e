"""Word lists as tables of lines, for tests."""


def lines_df(spark, rows):
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(rows)],
                                 "line_no bigint, line string")
