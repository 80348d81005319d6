"""Convert plan handles and query hashes between stored binary values and hex strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, to_binary

from auditloom.functions import ColumnOrName


def hex_handle(handle: ColumnOrName) -> Column:
    """Format a binary handle as uppercase hex with a ``0x`` prefix, preserving nulls."""
    return concat(lit("0x"), F.hex(handle))


def binary_handle(text: ColumnOrName) -> Column:
    """Parse a hex string to binary, inverting :func:`hex_handle`. Invalid hex fails the job."""
    return to_binary(regexp_replace(text, "^0[xX]", ""), lit("hex"))
