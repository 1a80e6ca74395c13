SELECT row_id, receiver_id, time, cn0_dev, doppler_dev, pseudo_dev FROM {compared_rows}
