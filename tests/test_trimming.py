from monthcast.functions.parsing import strip_blanks


def test_blanks_are_trimmed_without_a_regular_expression(spark):
    texts = spark.createDataFrame([("\x00\t a \xa0b\n \x1f",), ("\xa0",), (" \n",), (None,)], "text string")
    assert [r[0] for r in texts.select(strip_blanks("text")).collect()] == ["a \xa0b", "\xa0", "", None]
    assert "regexp" not in str(strip_blanks("text"))
