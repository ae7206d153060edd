"""Cleaned tables are reused for the same input files only."""

import os
import shutil

from compare import data_dir

from estateprep.plans import prepare


def test_replaced_input_is_cleaned_anew(spark, scratch):
    def deliver(data_set):
        for table in ("realty_listings", "store_locations", "zip_centroids"):
            name = f"{table}.parquet"
            shutil.copyfile(os.path.join(data_dir(data_set), name), os.path.join(scratch, name))

    deliver("sf0.001")
    first = prepare.load_cleaned(spark, scratch, validate=False)
    assert prepare.load_cleaned(spark, scratch, validate=False) is first
    deliver("odd")
    second = prepare.load_cleaned(spark, scratch, validate=False)
    assert second is not first and second.n_loaded != first.n_loaded
