SELECT snapshot_path, member_id, member_index, guid, is_active, balance, age,
       name.first AS name_first, name.last AS name_last,
       contact.email AS contact_email, contact.phone AS contact_phone,
       contact.address.street AS contact_address_street, contact.address.city AS contact_address_city,
       contact.address.state AS contact_address_state, contact.address.zip AS contact_address_zip,
       registered, latitude, longitude, tags, friends, favorite_fruit
FROM member_snapshots
