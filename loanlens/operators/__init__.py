"""DataFrame -> DataFrame operators of the credit pipeline and its reports."""
