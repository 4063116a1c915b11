SELECT * EXCLUDE (doc) FROM latest_touchpoints
