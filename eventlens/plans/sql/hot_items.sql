SELECT window_end, rank, item_id, cnt FROM ($rank_in_window) WHERE rank <= 5
