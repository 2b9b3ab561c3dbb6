SELECT topic, msg_offset, field_name, json_kind, stored_int, stored_text
FROM decoded_fields WHERE converted
