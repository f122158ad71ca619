"""Arrow columns as tasks read them."""

import numpy as np
import pyarrow as pa
import pytest

from tickloom.functions import arrays


def test_groups_span_batches_and_share_them():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int32())})
        for keys in ([0, 0, 3], [], [3], [3, 4, 7])
    ]
    groups = arrays.iter_consecutive_groups(batches, "key")
    assert [(key, len(rows)) for key, rows in groups] == [
        (0, 2),
        (3, 3),
        (4, 1),
        (7, 1),
    ]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_images_are_read_in_place(kind):
    column = pa.array([b"a", b"bc", b"de", b"fgh"], kind)
    matrix = arrays.binary_column_to_matrix(column[1:3])
    assert [bytes(row) for row in matrix] == [b"bc", b"de"]
    assert np.shares_memory(matrix, np.frombuffer(column.buffers()[2], np.uint8))


@pytest.mark.parametrize("values", [[b"a", b"bcd"], [b"ab", None]])
def test_uneven_or_missing_images_are_refused(values):
    with pytest.raises(ValueError, match="equally long"):
        arrays.binary_column_to_matrix(pa.array(values))


def test_packed_lists_read_like_the_lists():
    column = pa.array([[9.0], [0.1, None], [-2.5, 1e30]], pa.list_(pa.float32()))[1:]
    assert np.array_equal(
        arrays.to_numeric_matrix(arrays.pack_singles(column), 2),
        arrays.list_column_to_matrix(column, 2),
    )
