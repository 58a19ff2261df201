"""Run a Python function on each value of a column, in Arrow batches, and split text into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}

# A-Z become a-z; ASCII characters other than letters and digits become spaces.
# Bytes of 128 and more belong to non-ASCII characters, which are word characters.
_LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def letter_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of UTF-8 ``text``: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_LETTERS_AND_DIGITS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text``, unchanged: runs of anything but ASCII white space."""
    return text.split() if text else []


def arrow_type(kind: DataType) -> pa.DataType:
    """The Arrow type of a Spark type built from the plain types above, arrays and structs."""
    if isinstance(kind, ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    if isinstance(kind, StructType):
        return pa.struct([(field.name, arrow_type(field.dataType)) for field in kind])
    return ARROW_TYPES[kind.simpleString()]


def per_batch(make: Callable[[], Callable[[list], list]], returns: str) -> Callable[..., Column]:
    """A column function that applies Python code to batches of values.

    ``make`` runs once per task and returns the function from a list of values
    (None for null) to the list of their results; a struct is a tuple. Cast
    text to binary to get its UTF-8 bytes without decoding. The function runs
    once per row even where several fields of its result are used.
    """
    result = arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            yield pa.array(apply(batch.to_pylist()), type=result)

    return F.arrow_udf(run, returns).asNondeterministic()


def per_value(make: Callable[[], Callable], returns: str) -> Callable[..., Column]:
    """Like :func:`per_batch`, for a function of one value."""

    def make_for_list():
        apply = make()
        return lambda values: [apply(value) for value in values]

    return per_batch(make_for_list, returns)


# Longer texts are rare, and would take the most memory.
REMEMBERED_LENGTH = 64


class Memo(dict):
    """Results of ``function`` by argument; emptied when ``limit`` are held, so memory stays bounded.

    Results for texts of over ``REMEMBERED_LENGTH`` characters or bytes aren't kept.
    """

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if isinstance(key, (str, bytes)) and len(key) > REMEMBERED_LENGTH:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


_built: dict = {}


def per_process(make: Callable, *args):
    """``make(*args)``, kept for the next tasks of this Python worker until other arguments come."""
    key = (make, args)
    if key not in _built:
        _built.clear()
        _built[key] = make(*args)
    return _built[key]
