"""Physical plan text for plan assertions, read through DataFrame.explain."""

import contextlib
import io


def plan_text(df, executed: bool = True) -> str:
    """The formatted physical plan; after running the query when executed=True,
    so adaptive execution shows its final plan."""
    if executed:
        df.collect()  # runs this DataFrame's own plan, so the final adaptive plan is shown
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def count_of(text: str, operator: str) -> int:
    """Occurrences of an operator in the plan tree (the final plan, once executed)."""
    head = text.split("\n\n", 1)[0]
    head = head.split("== Initial Plan ==", 1)[0]
    return head.count(operator)
