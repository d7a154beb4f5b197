"""DataFrame -> DataFrame operators. Time-series operators take ``keys``: the columns that identify a
series. ``keys=[]`` is one total series; non-empty keys run every series in one Spark job."""
