SELECT * FROM {blended_epochs} WHERE spoofed IN (0, 1)
