"""DataFrame -> DataFrame operators over bars, panels, scores and trades."""
