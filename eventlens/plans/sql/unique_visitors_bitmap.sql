WITH views AS ($stored_views) FROM ($marked_positions)
