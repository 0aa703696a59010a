"""Column expressions shared by the operators. All run inside the JVM."""

from larkspur.functions.random import normal, poisson_one, uniform, uniform_sql
from larkspur.functions.text import WORD_PATTERN, tokens, words_and_gaps

__all__ = ["normal", "poisson_one", "uniform", "uniform_sql", "WORD_PATTERN", "tokens", "words_and_gaps"]
