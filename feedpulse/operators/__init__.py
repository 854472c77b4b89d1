"""Pure DataFrame -> DataFrame operators. None of them reads the clock or collects."""
