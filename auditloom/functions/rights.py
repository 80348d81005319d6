"""Folder rights, which an inventory records as names such as ``Modify, Synchronize`` or as numbers.

Both stand for a Windows access mask, in which each bit is one basic right.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat_ws,
    exists,
    isnull,
    lit,
    lower,
    map_from_arrays,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

from auditloom.functions import ColumnOrName, as_column

# Names and masks from .NET's FileSystemRights: basic rights, their directory aliases, and the
# standard composite rights, ordered from most to least permissive.
BASIC_RIGHTS = {
    "ReadData": 0x1,
    "WriteData": 0x2,
    "AppendData": 0x4,
    "ReadExtendedAttributes": 0x8,
    "WriteExtendedAttributes": 0x10,
    "ExecuteFile": 0x20,
    "DeleteSubdirectoriesAndFiles": 0x40,
    "ReadAttributes": 0x80,
    "WriteAttributes": 0x100,
    "Delete": 0x10000,
    "ReadPermissions": 0x20000,
    "ChangePermissions": 0x40000,
    "TakeOwnership": 0x80000,
    "Synchronize": 0x100000,
}
_SYNONYMS = {
    "ListDirectory": 0x1,
    "CreateFiles": 0x2,
    "CreateDirectories": 0x4,
    "Traverse": 0x20,
}
LEVELS = {
    "FullControl": 0x1F01FF,
    "Modify": 0x301BF,
    "ReadAndExecute": 0x200A9,
    "Read": 0x20089,
    "Write": 0x116,
}
# Windows generic access bits (all, execute, write, read) and the basic rights each maps to.
_GENERIC_BITS = {
    "GenericAll": 0x10000000,
    "GenericExecute": 0x20000000,
    "GenericWrite": 0x40000000,
    "GenericRead": 0x80000000,
}
_GENERIC_RIGHTS = dict(
    zip(_GENERIC_BITS.values(), (0x1F01FF, 0x1200A0, 0x120116, 0x120089))
)


def rights_mask(rights: ColumnOrName) -> Column:
    """Combine comma-separated names and numbers into a bitmask of basic rights.

    Names are case-insensitive, and unknown names are ignored.
    """

    def merge_masks(acc: Column, mask: Column) -> Column:
        return acc.bitwiseOR(coalesce(mask, lit(0)))

    return aggregate(
        _parse_masks(rights), lit(0).cast("long"), merge_masks, _resolve_generic_rights
    )


def has_unknown_rights(rights: ColumnOrName) -> Column:
    """Check whether a rights list contains a token that :func:`rights_mask` cannot parse."""
    return exists(_parse_masks(rights), isnull)


def rights_names(mask: ColumnOrName) -> Column:
    """Return the comma-separated names of the basic rights set in a mask."""
    names = (when(_has_bits(mask, bit), name) for name, bit in BASIC_RIGHTS.items())
    return concat_ws(", ", *names)


def rights_level(mask: ColumnOrName) -> Column:
    """Return the highest standard level a mask grants, else ``"Special"`` (``"None"`` if zero)."""
    levels = (when(_has_bits(mask, bits), name) for name, bits in LEVELS.items())
    return coalesce(*levels, when(as_column(mask) == 0, "None").otherwise("Special"))


def _parse_masks(rights: ColumnOrName) -> Column:
    """Parse a comma-separated rights list into an array of masks, with null for unknown tokens."""
    by_name = LEVELS | BASIC_RIGHTS | _SYNONYMS | _GENERIC_BITS
    masks = map_from_arrays(
        lit(list(map(str.lower, by_name))), lit(list(by_name.values()))
    )
    tokens = array_remove(split(lower(replace(rights, lit(" "))), ","), "")
    return transform(
        tokens, lambda t: coalesce(try_element_at(masks, t), t.try_cast("long"))
    )


def _resolve_generic_rights(mask: Column) -> Column:
    resolved = mask.bitwiseAND(LEVELS["FullControl"])
    for generic_bit, basic_mask in _GENERIC_RIGHTS.items():
        resolved = resolved.bitwiseOR(
            when(_has_bits(mask, generic_bit), basic_mask).otherwise(0)
        )
    return resolved


def _has_bits(mask: ColumnOrName, bits: int) -> Column:
    return as_column(mask).bitwiseAND(bits) == bits
