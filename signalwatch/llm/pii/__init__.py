"""Personal data replaced by keyed surrogates, in built-in expressions only."""

from signalwatch.llm.pii.replacement import replace_personal_data

__all__ = ["replace_personal_data"]
