"""panelflow: Spark jobs for loan-risk panels, metric series, outlier bands and motion tracks.

Every operator is a function from DataFrames to DataFrames, so it composes with
``DataFrame.transform`` and runs as one distributed plan over all loans, services,
series or tracks at once.  Jobs in ``panelflow.plans`` read the raw tables from a
folder and return the finished result.
"""

__all__ = ["session"]
