"""Helpers for composing SQL expressions."""


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def bind(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Spark evaluates `body` without codegen."""
    return f"transform(array({value}), {name} -> {body})[0]"
