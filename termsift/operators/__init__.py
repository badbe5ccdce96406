"""DataFrame -> DataFrame steps of the feature chain and its reports."""
