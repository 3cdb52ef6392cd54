"""Sales ledgers, gross profit and their audits on Spark, for a business paid in two currencies."""

from marginbook.books import Books
from marginbook.errors import InputError, RejectedLinesError
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Csv, Source, SourceFolder

__all__ = [
    "STANDARD",
    "Books",
    "Csv",
    "InputError",
    "RejectedLinesError",
    "Rules",
    "Source",
    "SourceFolder",
]
