"""In-memory size estimation for decoded rows."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from gaugeline.functions.text import quote_identifier

# Size of a fixed-width value, a reference or a null bitmap.
_WORD_BYTES = 8


def estimate_row_bytes(schema: StructType) -> str:
    """Return SQL that estimates a row's in-memory size in bytes, including nested values."""
    return f"bigint({_estimate_struct_bytes('', schema)})"


def _estimate_struct_bytes(prefix: str, schema: StructType) -> int | str:
    sizes = [
        _estimate_value_bytes(prefix + quote_identifier(field.name), field.dataType)
        for field in schema
    ]
    fixed_bytes = _WORD_BYTES + sum(size for size in sizes if isinstance(size, int))
    variable_sizes = [size for size in sizes if isinstance(size, str)]
    return (
        " + ".join([f"{fixed_bytes}L", *variable_sizes])
        if variable_sizes
        else fixed_bytes
    )


def _estimate_value_bytes(value: str, data_type: DataType) -> int | str:
    """Return the size as an int for fixed-width types, or as a SQL expression otherwise."""
    match data_type:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({value}), 0) + {2 * _WORD_BYTES}L"
        case VariantType():
            return _estimate_value_bytes(f"to_json({value})", StringType())
        case StructType():
            struct_size = _estimate_struct_bytes(f"{value}.", data_type)
            return (
                _WORD_BYTES + struct_size
                if isinstance(struct_size, int)
                else f"{_WORD_BYTES} + {struct_size}"
            )
        case MapType():
            accessors = (
                ("map_keys", data_type.keyType),
                ("map_values", data_type.valueType),
            )
            return " + ".join(
                _estimate_value_bytes(f"{fn}({value})", ArrayType(dtype))
                for fn, dtype in accessors
            )
        case ArrayType():
            item_size = _estimate_value_bytes("item", data_type.elementType)
            if isinstance(item_size, int):
                return f"coalesce(array_size({value}), 0) * {item_size}L + {3 * _WORD_BYTES}"
            return f"coalesce(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0) + {3 * _WORD_BYTES}"
    return _WORD_BYTES
