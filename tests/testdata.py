"""Where the test tables live: ``$TEST_DATA_DIR/<scale>``."""

import os


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
