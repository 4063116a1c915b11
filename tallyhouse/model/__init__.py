"""Current-state business entities, derived from feeds with late-arriving, out-of-order and duplicate versions."""
