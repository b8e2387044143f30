"""DataFrame -> DataFrame operators of the payment engine."""
