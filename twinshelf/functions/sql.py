"""Text similarity metrics as SQL UDFs. They are defined in SQL, so Spark inlines them into generated code."""

from pyspark.sql import SparkSession

from twinshelf.functions.text import WORD_PATTERN


def register_text_similarity_functions(
    spark: SparkSession, database: str | None = None
) -> None:
    """Register `word_jaccard(a, b)` and `edit_distance(a, b)`, replacing any existing definitions.

    The functions are permanent if `database` is given, and session-scoped otherwise.
    """
    a, b = (
        f"regexp_extract_all(upper(coalesce({arg_name}, '')), r'{WORD_PATTERN}', 0)"
        for arg_name in "ab"
    )
    definitions = {
        "word_jaccard": f"DOUBLE RETURN size(array_intersect({a}, {b})) / greatest(size(array_union({a}, {b})), 1)",
        "edit_distance": "INT RETURN levenshtein(coalesce(a, ''), coalesce(b, ''))",
    }
    for name, definition in definitions.items():
        function_clause = (
            f"FUNCTION `{database}`.{name}"
            if database
            else f"TEMPORARY FUNCTION {name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {function_clause}(a STRING, b STRING) RETURNS {definition}"
        )
