SELECT row_id, receiver_id, time, typical_interval, is_gap, real_pseudo_jump FROM {derived_rows}
