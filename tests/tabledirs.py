"""Where the test tables are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

DATA = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA, name)
