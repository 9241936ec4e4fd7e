import pyarrow.parquet as pq
import pytest

from docklake.schemas import STATUS
from docklake.sources.lake import Lake
from tests.builders import read_data_files, status_table
from tests.scaling.measures import history


def test_partition_is_single_file_and_checksum_detects_corruption(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(STATUS, status_table(spark, history()))
    ((path, content),) = read_data_files(tmp_path).items()
    assert list(path.parent.iterdir()) == [path]

    # Deliberately corrupt the file by flipping one bit in the last byte of the first column chunk.
    offset = (
        len(b"PAR1")
        + pq.read_metadata(path).row_group(0).column(0).total_compressed_size
        - 1
    )
    path.write_bytes(
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
    )
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        lake.read(STATUS).collect()
