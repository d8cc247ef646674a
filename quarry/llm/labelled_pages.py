"""Labelled web pages for the main-text model.

The pages are made up and cover common layouts.  ``data-main`` says whether an
element's subtree is main text ("yes") or not ("no").
"""

PAGES = [
    # A news site: semantic elements, a sidebar, reader comments below the story.
    """<html><head><title>Harbour</title></head><body>
    <header class="site-header"><div class="logo">The Daily Harbour</div><form class="search"><label>Search</label></form></header>
    <nav class="menu"><ul><li><a>Home</a></li><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
    <div class="ad">Buy two lamps and get a third one free this week only.</div>
    <article data-main="yes"><h1>Harbour opens again after the storm</h1>
    <div class="byline" data-main="no">By our reporter, 3 May</div>
    <p>Ships returned to the harbour on Monday, four days after a storm had torn two cranes from their rails and flooded
    the lower docks. Crews had worked through the night to clear the channel of timber, nets and broken pallets.</p>
    <p>No one was hurt.</p>
    <h2>What comes next</h2>
    <p>Repairs will take until autumn, the port said, and cost about as much as a new ferry. Fishermen may land their catch
    at the northern pier until then, where a second cold store opens next week.</p>
    <aside class="related" data-main="no"><h3>Read more</h3><ul><li><a>How cranes are built</a></li><li><a>Storms of the century</a></li></ul></aside>
    <p>The ferry runs as usual.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a>Ten walks by the sea</a></li><li><a>A recipe for fish soup</a></li></ul>
    <div class="newsletter">Get our letter every morning. It is free and you can leave at any time.</div></aside>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I was there and it was far worse than you write. The whole
    quay was under water and nobody came to help us until noon.</p></div><div class="comment"><p>Well done to the crews!</p></div></section>
    <footer class="site-footer"><p>&copy; The Daily Harbour</p><ul><li><a>Imprint</a></li><li><a>Privacy</a></li></ul></footer></body></html>""",
    # A blog on nested divisions, without semantic elements.
    """<html><body><div id="wrapper"><div id="header"><div class="title"><a>Notes on bread</a></div><div class="tagline">Flour, water, salt</div></div>
    <div id="nav" class="navigation"><a>Start</a> <a>Archive</a> <a>About</a></div>
    <div id="content"><div class="post" data-main="yes"><h2>Why dough needs time</h2>
    <div class="meta" data-main="no">Posted on Tuesday in <a>Baking</a></div>
    <div class="entry"><p>Time does what kneading cannot. Over a long, cool night the flour takes up water by itself, gluten strands line up, and
    the yeast makes flavours that a quick rise never reaches.</p><p>Try it once:</p>
    <ol><li>Mix flour, water and salt in the evening.</li><li>Fold the dough twice before bed.</li><li>Bake in the morning.</li></ol>
    <p>You will taste it.</p></div>
    <div class="share social" data-main="no"><a>Tweet</a> <a>Mail</a> <a>Print</a></div></div>
    <div id="respond" class="reply"><h3>Leave a reply</h3><form><p>Your address will not be shown to other readers of this page.</p></form></div></div>
    <div id="sidebar" class="widget"><h4>About me</h4><p>I bake at home and write about it here since the oven broke for the first time.</p>
    <ul><li><a>March</a></li><li><a>April</a></li></ul></div>
    <div id="footer"><p>Powered by flour. All rights reserved.</p></div></div>
    <div class="cookie notice banner">We use cookies to make this page better. <a>Accept</a></div></body></html>""",
    # Reference documentation with code, a table and a list of chapters.
    """<html><body><header class="topbar"><a>Docs</a> <a>Download</a></header>
    <div class="breadcrumb"><a>Docs</a> / <a>Files</a></div>
    <nav class="toc"><ul><li><a>Open</a></li><li><a>Read</a></li><li><a>Close</a></li></ul></nav>
    <main role="main" data-main="yes"><h1>Reading files</h1><p>A file is read in blocks. Each call returns the next block, or nothing once the end is reached.</p>
    <pre>while block = file.read(4096): use(block)</pre><h2>Options</h2>
    <table><thead><tr><th>Name</th><th>Meaning</th></tr></thead><tbody><tr><td>size</td><td>Bytes in one block</td></tr><tr><td>wait</td>
    <td>Whether a call may wait for data</td></tr></tbody></table>
    <section><h2>Errors</h2><p>A missing file raises an error before the first block. See also <a>opening files</a>.</p>
    <blockquote><p>Never ignore an error while closing.</p></blockquote><dl><dt>EOF</dt><dd>The end of the file.</dd></dl></section>
    <div class="pager pagination" data-main="no"><a>Previous</a> <a>Next</a></div></main>
    <footer><p>Version 3. Built last night.</p></footer></body></html>""",
    # A shop's article page with advertising between the paragraphs and a form around everything.
    """<html><body><form id="page"><div class="navbar"><ul><li><a>Shop</a></li><li><a>Guide</a></li><li><a>Basket</a></li></ul></div>
    <div class="alert notice">Orders placed today arrive after the holidays.</div>
    <div class="article-body" data-main="yes"><h1>How to choose a tent</h1><p>Think of the worst night first. A tent that stands in wind and rain will do on a
    calm night as well, while the reverse is a long walk home.</p>
    <div class="advert ads" data-main="no"><p>Tents from 99. Only while stocks last, order now and save on the delivery.</p></div>
    <p>Weigh it.</p><p>Two people can share the load, one person cannot. Below two kilograms most tents give up either room or strength, so decide which of them
    matters more to you before you look at prices.</p><figure><figcaption>A ridge tent in the snow</figcaption></figure></div>
    <div class="promo sponsored"><h3>You may also like</h3><p>Sleeping bags for every season, now with free delivery to your door.</p></div>
    <div class="subscribe popup"><p>Join our club and get ten percent off your first order.</p></div>
    <div class="footer"><ul><li><a>Help</a></li><li><a>Terms</a></li></ul></div></form></body></html>""",
    # An old page: a plain body with headings, paragraphs and a menu of links.
    """<html><body data-main="yes"><h1>The mill on the river</h1><div class="menu" data-main="no"><a>Up</a> <a>Index</a></div>
    <p>The mill was built in a year of famine, when the lord had grain and nobody to grind it.</p><p>It burned twice.</p>
    <p>After the second fire the millers used stone up to the roof, and that is the building that still stands by the weir. Its wheel turns on the first Sunday of
    each month, if there is water enough.</p><footer data-main="no">Last changed in spring</footer></body></html>""",
    # Short items: an article of few words among long boilerplate.
    """<html><body><nav><ul><li><a>News</a></li><li><a>Weather</a></li></ul></nav>
    <div class="ad">Save on winter tyres at every branch near you, including fitting and storage until the spring, with no booking fee at all.</div>
    <article data-main="yes"><h1>Snow</h1><p>Roads are closed.</p><p>Stay home.</p><p>Schools open at ten.</p></article>
    <footer>&copy; News &middot; We report from all valleys of the region, day and night, and thank all readers for their hints and pictures.</footer></body></html>""",
    """<html><body><nav><ul><li><a>Start</a></li><li><a>Poems</a></li></ul></nav><div class="banner">Vote for us!</div>
    <article data-main="yes"><header><h1>Evening</h1></header><p>The lamp is lit.</p><p>A moth comes in.</p><section><p>Nobody speaks, and the clock on the
    wall has stopped again at a quarter past four, as it did in the summer when the visitors came.</p></section>
    <footer data-main="no">Filed under <a>night</a></footer><nav class="tags" data-main="no"><a>lamp</a> <a>moth</a></nav></article>
    <section class="comments"><article class="comment"><p>Lovely. I read it to my mother and she asked for it a second time.</p></article></section>
    <footer>All poems belong to their authors.</footer></body></html>""",
    # A forum thread: the opening post is the text, the answers are readers' comments.
    """<html><body><div class="header"><a>Garden forum</a> <a>Log in</a></div><div class="breadcrumbs"><a>Forum</a> <a>Trees</a></div>
    <main><div class="content" data-main="yes"><h1>My pear tree drops its leaves</h1><div class="text">It stands in clay and gets sun from noon on. Since June the leaves turn
    brown at the edge and fall. I water it every second day. What am I doing wrong?</div></div>
    <div class="comments replies"><div class="comment"><div class="text">Less water. Clay holds it for a week, and roots need air as much as they need a drink.</div></div>
    <div class="comment"><div class="text">Same here!</div></div></div></main>
    <aside class="sidebar"><ul><li><a>New threads</a></li><li><a>Rules</a></li></ul></aside><footer class="footer"><a>Contact</a></footer></body></html>""",
    # A wiki page and a manual: text in sections, tables and lists.
    """<html><body><div id="mw-head" class="menu"><ul><li><a>Read</a></li><li><a>Edit</a></li></ul></div><div class="sitenotice notice">Help us pay for the servers.</div>
    <main><h1 data-main="yes">Barley</h1><div class="toc" data-main="no"><ul><li><a>Use</a></li><li><a>Yield</a></li></ul></div>
    <div class="content text" data-main="yes"><p>Barley is a grass with a long beard. It ripens early and bears cold summers, so it grows further north than wheat.</p>
    <h2>Use</h2><ul><li>Malt for beer and vinegar</li><li>Feed</li><li>Soup</li></ul><h2>Yield</h2><table><tr><th>Country</th><th>Tonnes</th></tr>
    <tr><td>Here</td><td>12</td></tr><tr><td>There</td><td>9</td></tr></table><pre>yield = grain / area</pre><blockquote>Bread is better from wheat.</blockquote></div></main>
    <footer id="footer"><ul><li><a>About</a></li></ul><p>Text may be shared under the same terms.</p></footer></body></html>""",
    """<html><body><header class="header"><a>Pump works</a></header><nav class="sidebar"><ul><li><a>Setup</a></li><li><a>Care</a></li></ul></nav>
    <main data-main="yes"><h1>Setting up the pump</h1><p>Place the pump on level ground, no more than five metres above the water.</p><section><h2>Parts</h2>
    <table><thead><tr><th>Part</th><th>Number</th></tr></thead><tbody><tr><td>Hose</td><td>2</td></tr><tr><td>Clamp</td><td>4</td></tr></tbody></table>
    <ol><li>Fill the housing.</li><li>Close the valve.</li></ol><pre>pump --start</pre><dl><dt>Red light</dt><dd>The filter is full.</dd></dl></section></main>
    <footer><p>All rights reserved.</p></footer></body></html>""",
]
